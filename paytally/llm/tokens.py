"""Token ids of whole texts from a public byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from paytally.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if it prints, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer of a ``tokenizer.json`` file whose merges have the order of their ids, for texts without special tokens."""
    with open(vocabulary, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"] for t in content.get("added_tokens", [])}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


# The fast tokenizer's pattern engine runs out of stack on longer runs of white space.
LONG_SPACE = re.compile(r"\s{10000}")


@lru_cache(maxsize=2)
def _plain_tokenizer(vocabulary: str) -> tuple[Tokenizer, re.Pattern | None]:
    """The tokenizer as its file describes it, and a pattern of the strings it has special tokens for."""
    tokenizer = Tokenizer.from_file(vocabulary)
    added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, re.compile("|".join(added)) if added else None


def encode(text: str | None, vocabulary: str) -> list[int]:
    """The ids of one whole text; none for a null or empty one.

    The string of a special token inside a text becomes that token, as the vocabulary file says.
    """
    if not text:
        return []
    plain, special = _plain_tokenizer(vocabulary)
    if (special and special.search(text)) or (len(text) > 10_000 and LONG_SPACE.search(text)):
        return plain.encode(text, add_special_tokens=False).ids
    return load_encoding(vocabulary).encode_ordinary(text)


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of each row of ``(doc_id, text)``; ``end_id`` closes every text, also an empty one."""
    for batch in batches:
        for a, b in slices(batch.column(1)):
            for doc_id, text in zip(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist()):
                ids = encode(text, vocabulary)
                ids.append(end_id)
                yield doc_id, np.array(ids, np.uint32)


def groups(
    documents: Iterator[tuple[int | None, np.ndarray]], most_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Consecutive documents with about ``most_tokens`` tokens together."""
    doc_ids, ids, held = [], [], 0
    for doc_id, own in documents:
        doc_ids.append(doc_id)
        ids.append(own)
        held += len(own)
        if held >= most_tokens:
            yield doc_ids, ids
            doc_ids, ids, held = [], [], 0
    if ids:
        yield doc_ids, ids
