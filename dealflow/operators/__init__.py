"""General-purpose DataFrame operators that return exact results and stay well distributed under key skew."""
