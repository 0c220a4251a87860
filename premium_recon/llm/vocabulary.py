"""Pieces of public tokenizer vocabularies, read from rank files (base64 piece and rank on each line)."""

from __future__ import annotations

import base64
import os

MULTILINGUAL, ENGLISH = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"


def read_pieces(path: str | None = None, name: str = MULTILINGUAL) -> list[bytes]:
    """The pieces in rank order; without a path, of file `name` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
