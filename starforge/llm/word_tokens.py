"""Token ids of whole documents from a `tokenizers` vocabulary file.

The file is read once by the session that plans the job and sent to the
tasks, whose machines need no copy of it. Its size is that of a vocabulary,
whatever the data. A Python worker keeps its encoder, with the words that it
has met, from one task to the next.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from starforge.llm.texts import WordEncoder, runs

END_ID = 1

# Words encoded in one call, and in one text of it.
AT_ONCE = 8_000
TOGETHER = 100

# Stands after each word, so that one text can hold many. It has one id, and only a word that holds it can share that.
MARK = "|"

_kept: dict[int, WordEncoder] = {}


def word_ids(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all `words`, one word after the other, and how many each has."""

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    [mark] = encode([MARK])[0]
    marked = pc.match_substring(words, MARK)
    plain, others = words.filter(pc.invert(marked)), words.filter(marked)
    ids, sizes = [], []
    for start in range(0, len(plain), AT_ONCE):
        some = plain.slice(start, AT_ONCE).to_pylist()
        texts = [f" {MARK} ".join([*some[i:i + TOGETHER], ""]) for i in range(0, len(some), TOGETHER)]
        flat = np.fromiter(chain.from_iterable(encode(texts)), np.uint32)
        ends = np.flatnonzero(flat == mark)
        ids.append(np.delete(flat, ends))
        sizes.append(np.diff(ends, prepend=-1) - 1)
    for start in range(0, len(others), AT_ONCE):
        lists = encode(others.slice(start, AT_ONCE).to_pylist())
        ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
        sizes.append(np.fromiter(map(len, lists), np.int64))
    # Back to the order of `words`.
    sizes = np.concatenate(sizes)
    place = np.argsort(np.argsort(marked.to_numpy(zero_copy_only=False), kind="stable"))
    return runs(np.concatenate(ids), (np.cumsum(sizes) - sizes)[place], sizes[place]), sizes[place]


def kept_encoder(rules: str) -> WordEncoder:
    """The encoder of this Python worker, made anew only when the vocabulary is another one."""
    from tokenizers import Tokenizer

    name = zlib.crc32(rules.encode())
    if name not in _kept:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(rules)
        _kept.clear()
        _kept[name] = WordEncoder(lambda words: word_ids(tokenizer, words), END_ID)
    return _kept[name]


def word_tokenizer(spark: SparkSession, path: str) -> tuple[Callable[[], WordEncoder], int]:
    """A maker of encoders for use inside tasks, and the number of ids in the vocabulary.

    The vocabulary must be one that lower-cases and drops white space before it
    merges characters.
    """
    from tokenizers import Tokenizer

    rules = Path(path).read_text(encoding="utf-8")
    shared = spark.sparkContext.broadcast(rules)
    return lambda: kept_encoder(shared.value), Tokenizer.from_str(rules).get_vocab_size()
