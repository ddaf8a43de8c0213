"""Deduplicate blocks of lines across the corpus, such as licences, menus and copied passages.

Texts are split by content-defined chunking, using a rolling hash over the hashes of adjacent lines. Boundaries
depend only on nearby content, so a block is chunked the same way wherever it appears. Hashes identify candidate
duplicates; only their content is fetched, and they count as duplicates only if their bytes are equal.

A passage of one or a few lines, pasted between other lines, may share no chunk with its original. To cover this,
every line also starts and ends a paragraph: the shortest run of whole lines above a word threshold, compared like
a chunk. In any passage above that threshold, the paragraphs cover all its lines regardless of the surrounding text.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockcast.errors import ConfigurationError
from stockcast.llm.columns import wrap_documents, document_key, let, unwrap_with_text
from stockcast.llm.lookups import join_lookup
from stockcast.llm.workers import apply_text_udf
from stockcast.runtime import stage_to_parquet

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 0x9E3779B97F4A7C15 % _HASH_MODULUS
_CHUNKS_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())])
)
_SPAN_BYTES = 32
_PACKED_SPAN_BYTES = 8
_SPAN_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Chunker:
    """Starts a chunk at a line if the rolling hash of the ``window`` lines ending there is a multiple of ``divisor``.

    Chunks have at least ``min_lines`` lines, and ``min_lines + divisor - 1`` on average. Blank lines are not
    counted and never create a boundary; they attach to the preceding line. A paragraph is a run of lines with more
    than ``paragraph_words`` words; None disables paragraphs. Lowering ``hash_bits`` causes more byte comparisons
    but never changes the result.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2
    hash_bits: int = 63
    paragraph_words: int | None = 50

    def __post_init__(self) -> None:
        if (
            min(self.window, self.divisor, self.min_lines) < 1
            or not 0 <= self.hash_bits <= 63
        ):
            raise ConfigurationError(
                "window, divisor and min_lines must be positive, and hash_bits at most 63"
            )
        if self.paragraph_words is not None and self.paragraph_words < 0:
            raise ConfigurationError("paragraph_words can't be negative")

    def candidates(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return all spans eligible for removal: the text's chunks and paragraphs, which may overlap."""
        return sorted({*self.chunks(text), *self.paragraphs(text)})

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return each chunk's byte range in the newline-terminated text, and its hash. Short texts have no chunks."""
        text = text if text.endswith(b"\n") else text + b"\n"
        oldest_weight = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        starts = [0]
        line_hashes = [0] * self.window
        rolling_hash = 0
        offset = 0
        n_lines = 0
        for line in text[:-1].split(b"\n"):
            if line and not line.isspace():
                line_hashes.append(xxh64_intdigest(line))
                rolling_hash = (
                    rolling_hash * _HASH_BASE
                    + line_hashes[-1]
                    - line_hashes[-1 - self.window] * oldest_weight
                ) % _HASH_MODULUS
                if n_lines >= self.min_lines and rolling_hash % self.divisor == 0:
                    starts.append(offset)
                    n_lines = 0
                n_lines += 1
            offset += len(line) + 1
        # Merge a trailing chunk with fewer than min_lines lines into the previous chunk.
        boundaries = [
            *(starts if n_lines >= self.min_lines else starts[:-1]),
            len(text),
        ]
        return [
            (start, end, self._hash(text[start:end]))
            for start, end in pairwise(boundaries)
        ]

    def paragraphs(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the byte range and hash of the shortest paragraphs starting and ending at each non-blank line.

        Ranges include the trailing newline.
        """
        if (word_threshold := self.paragraph_words) is None:
            return
        text = text if text.endswith(b"\n") else text + b"\n"
        starts = []
        ends = []
        cumulative_words = [0]
        offset = 0
        for line in text[:-1].split(b"\n"):
            if n_words := len(line.split(maxsplit=word_threshold)):
                starts.append(offset)
                ends.append(offset + len(line) + 1)
                cumulative_words.append(cumulative_words[-1] + n_words)
            offset += len(line) + 1
        line_ranges = {
            (first, bisect_right(cumulative_words, total + word_threshold))
            for first, total in enumerate(cumulative_words)
        }
        line_ranges |= {
            (bisect_left(cumulative_words, total - word_threshold) - 1, stop)
            for stop, total in enumerate(cumulative_words)
        }
        for first, stop in line_ranges:
            if first >= 0 and stop <= len(ends):
                start, end = starts[first], ends[stop - 1]
                yield start, end, self._hash(text[start:end])

    def _hash(self, content: bytes) -> int:
        return xxh64_intdigest(content) >> 64 - self.hash_bits


def remove_duplicate_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), report: bool = False
) -> DataFrame:
    """Remove chunks and paragraphs that occur earlier in the same document or in one with a smaller id.

    No rows are dropped. The first occurrence of each line is kept, so the corpus loses no content; cyclically
    repeating lines keep at least one full cycle. A fully duplicated text becomes empty. Null texts are unchanged,
    as are texts with fewer than ``min_lines`` lines and no paragraph.
    Rows with the same id and text are one document and get the same result; ties between different texts with
    the same id are broken by hash. ``n_chars`` is updated if present.

    Args:
        report: add ``removed``, the ``start`` and ``end`` of each removed chunk as UTF-8 byte offsets into the
            original text. Overlapping duplicates are merged, so the ranges are sorted and disjoint.
    """
    duplicates = stage_to_parquet(
        _group_spans_by_document(
            _merge_overlapping_spans(
                _find_duplicate_chunks(docs, _find_candidate_chunks(docs, chunker))
            )
        ),
        "copied_chunks",
    )
    joined_df = join_lookup(
        wrap_documents(docs, document_key()),
        duplicates,
        "key",
        _SPAN_BYTES * F.size("spans"),
    )
    text, spans = F.col("doc.text"), F.col("spans")
    clamped_spans = F.transform(
        spans,
        lambda span: span.withField("end", F.least(span["end"], F.octet_length(text))),
    )
    extra_columns = {"removed": F.coalesce(clamped_spans, F.array())} if report else {}
    return unwrap_with_text(
        joined_df, F.when(spans.isNotNull(), _remove_spans(text, spans)), extra_columns
    )


def _find_candidate_chunks(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of every chunk whose hash occurs more than once."""
    chunked_docs = docs.select(
        document_key().alias("key"),
        apply_text_udf(chunker.candidates, _CHUNKS_TYPE).alias("chunks"),
    )
    chunks = stage_to_parquet(
        chunked_docs.select("key", F.inline_outer("chunks")), "chunks"
    ).filter(F.col("hash").isNotNull())
    repeated_hashes = stage_to_parquet(
        chunks.groupBy("hash").count().filter(F.col("count") > 1), "repeated_hashes"
    )
    candidates = join_lookup(chunks, repeated_hashes, "hash").filter(
        F.col("count").isNotNull()
    )
    return stage_to_parquet(candidates.select("key", "start", "end"), "suspect_chunks")


def _find_duplicate_chunks(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate chunks, excluding the first occurrence of each distinct content.

    Grouping by content performs the exact byte comparison. Map-side aggregation reduces each content to its first
    occurrence before the shuffle, so even a chunk that appears in a third of all documents causes no skew.
    """
    # A duplicated text has one or two candidates per line. Packed into a long, each takes a quarter of a struct's space.
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    candidate_spans = stage_to_parquet(
        candidates.groupBy("key").agg(
            F.sort_array(F.collect_set(packed_span)).alias("spans")
        ),
        "wanted_chunks",
    )
    keyed_docs = docs.select(document_key().alias("key"), "doc_id", "text")
    candidate_docs = join_lookup(
        keyed_docs, candidate_spans, "key", _PACKED_SPAN_BYTES * F.size("spans")
    ).filter(F.col("spans").isNotNull())

    def extract_chunks(data: Column) -> Column:
        def extract_chunk(span: Column) -> Column:
            start = F.shiftright(span, 32).cast("int")
            end = span.bitwiseAND(0xFFFFFFFF).cast("int")
            content = data.substr(start + 1, end - start)
            return F.struct(
                start.alias("start"), end.alias("end"), content.alias("content")
            )

        return F.transform("batch", extract_chunk)

    # Overlapping paragraphs repeat a text's bytes many times, so extract them in batches to limit memory use.
    offsets = F.sequence(F.lit(1), F.size("spans"), F.lit(_SPAN_BATCH_SIZE))
    batches = F.transform(
        offsets, lambda offset: F.slice("spans", offset, _SPAN_BATCH_SIZE)
    )
    batched_df = candidate_docs.select(
        "key", "doc_id", "text", F.explode(batches).alias("batch")
    )
    chunks = batched_df.select(
        "key",
        "doc_id",
        F.inline(let(_to_newline_terminated_bytes(F.col("text")), extract_chunks)),
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "key", "start", "end")
    first_occurrences = (
        chunks.groupBy("content")
        .agg(F.min(sort_key).alias("first"))
        .select("first.key", "first.start", "first.end")
    )
    return candidates.distinct().join(
        first_occurrences, ["key", "start", "end"], "anti"
    )


def _merge_overlapping_spans(duplicates: DataFrame) -> DataFrame:
    """Merge each group of overlapping spans in a document into a single range."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = duplicates.withColumn(
        "opens", (F.col("start") >= F.coalesce(prev_max_end, F.lit(0))).cast("int")
    )
    runs = flagged_df.withColumn(
        "run", F.sum("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        runs.groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _group_spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )


def _to_newline_terminated_bytes(text: Column) -> Column:
    return (
        F.when(text.endswith("\n"), text)
        .otherwise(F.concat(text, F.lit("\n")))
        .cast("binary")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted spans from the text. The result ends with a newline only if the input did."""

    def concat_remaining_parts(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", parts).cast("binary")

    added_newline_length = (~text.endswith("\n")).cast("int")
    remaining_bytes = let(
        let(_to_newline_terminated_bytes(text), concat_remaining_parts),
        lambda data: data.substr(F.lit(1), F.length(data) - added_newline_length),
    )
    return remaining_bytes.cast("string")
