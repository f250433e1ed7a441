"""Conversion of texts to arrays of lower-case code points for the feature-hashing classifiers."""

import unicodedata
from typing import NamedTuple

import numpy as np

from foldwise.llm.batches import sizes_to_offsets


class Letters(NamedTuple):
    """Concatenated code points and per-text offsets, with a single 0 before and after each word."""

    codes: np.ndarray
    bounds: np.ndarray


def _fold_code_point(code: int) -> int:
    character = chr(code)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def extract_letters(texts: list[bytes]) -> Letters:
    """Extract lower-cased letters and combining marks. Other runs collapse to a word boundary."""
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    bounds = sizes_to_offsets([len(text) for text in padded])
    raw_codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    case_fold_table = np.bincount(raw_codes).astype(np.uint32)
    unique_codes = np.flatnonzero(case_fold_table)
    case_fold_table[unique_codes] = [
        _fold_code_point(code) for code in unique_codes.tolist()
    ]
    codes = case_fold_table.take(raw_codes)

    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    keep_mask[bounds[:-1]] = True
    return Letters(
        codes[keep_mask], bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds)
    )
