"""Load and parse the vocabulary files of public tokenizers."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from pathlib import Path

from dealflow.llm.wordpiece import WORD_START

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_tokenizer(path: str | None = None) -> str:
    """Read a local ``tokenizers`` JSON file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def extract_tokenizer_pieces(definition: str) -> set[bytes]:
    """Return the subword pieces of a WordPiece or byte-level tokenizer. Word-initial pieces have a leading space."""
    tokenizer = json.loads(definition)
    model = tokenizer["model"]
    special_tokens = {token["content"] for token in tokenizer.get("added_tokens", ())}
    tokens = [token for token in model["vocab"] if token not in special_tokens]
    if model["type"] == "WordPiece":
        return parse_wordpiece_tokens(tokens, model["continuing_subword_prefix"])
    if (tokenizer.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(
            "only WordPiece and byte-level vocabularies mark the pieces that begin a word"
        )
    alphabet = byte_level_alphabet()
    return {bytes(alphabet[symbol] for symbol in token) for token in tokens}


def parse_wordpiece_tokens(
    tokens: Iterable[str], subword_prefix: str = "##"
) -> set[bytes]:
    """Encode tokens as bytes, stripping ``subword_prefix`` from continuations and prepending a space to the rest."""
    return {
        (
            token.removeprefix(subword_prefix).encode()
            if token.startswith(subword_prefix)
            else WORD_START + token.encode()
        )
        for token in tokens
    }


def byte_level_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level tokenizers.

    Printable Latin-1 bytes other than space represent themselves. The rest are assigned in order from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }
