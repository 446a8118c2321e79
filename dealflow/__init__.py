"""Spark jobs that measure investment flowing into private companies working on a chosen topic."""

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.session import build_session

__all__ = ["DEFAULT_CONFIG", "StudyConfig", "build_session"]
