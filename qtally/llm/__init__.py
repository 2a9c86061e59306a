"""Operators that prepare text for training language models: URL policy, tokenization,
source mixing, duplicate removal, language, secrets, exact search and quality.

Each module holds one operator with a general interface over DataFrames; `queries`
applies them to whole tables. Nothing else in the library imports this package."""
