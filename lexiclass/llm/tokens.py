"""Byte-pair token ids of whole texts, encoded in the Python workers."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
# The marker whose id follows the last rank.
END_OF_TEXT = "<|endoftext|>"


def rank_table(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of a tokenizer folder (default: ``$TOKENIZER_DIR``).

    Read where the job is built and sent to the workers, which then need no
    copy of the file.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes()


def encoder(ranks: bytes) -> Callable[[str | None], np.ndarray]:
    """A function from text to token ids; a null text has none.

    The end-of-text marker is one token wherever it stands in a text, as in the
    tokenizer's own definition.
    """
    pairs = (line.split() for line in ranks.splitlines())
    mergeable = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=mergeable,
                                 special_tokens={END_OF_TEXT: len(mergeable)})
    return lambda text: np.array(encoding.encode(text or "", allowed_special="all"), dtype="<u4")
