"""Helpers for applying Python functions to full texts on executors with bounded memory."""

import os
from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stockcast.errors import ConfigurationError
from stockcast.llm.columns import text_or_empty

_SLICE_BYTES = 2 * 1024 * 1024
_MAX_CACHE_KEY_LENGTH = 64


def apply_text_udf(func: Callable[[bytes], Any], result_type: pa.DataType) -> Column:
    """Return a column that applies ``func`` to each ``text`` as UTF-8 bytes, treating null as empty.

    Results are emitted for a few megabytes of text at a time, regardless of the input batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_batch(texts):
                yield pa.array(
                    [func(text) for text in texts[batch_slice].to_pylist()], result_type
                )

    return F.arrow_udf(process_batches, from_arrow_type(result_type))(
        text_or_empty().cast("binary")
    )


def slice_batch(texts: pa.Array) -> list[slice]:
    """Split a batch of binary texts into contiguous slices of a few megabytes each."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
    starts = np.unique(slice_ids, return_index=True)[1].tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Any]
) -> Callable[[], Any]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result across tasks.

    Everything ``factory`` captures is broadcast, so it must be of a fixed size, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["build"])()
        return state["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoises ``compute(key)`` as ``cache[key]`` for at most ``capacity`` short keys.

    A full cache stops adding entries rather than evicting, since frequent words tend to appear early.
    It is cleared after many more misses, in case the input language has changed.
    """

    def __init__(self, compute: Callable[[Any], Any], capacity: int = 500_000) -> None:
        super().__init__()
        self.compute = compute
        self.capacity = capacity
        self.misses = 0

    def __missing__(self, key: Hashable) -> Any:
        value = self.compute(key)
        self.misses += 1
        if self.misses <= self.capacity:
            if len(key) <= _MAX_CACHE_KEY_LENGTH:
                self[key] = value
        elif self.misses > 10 * self.capacity:
            self.clear()
            self.misses = 0
        return value


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))
