"""Count the tokens of every text; huge texts are encoded in overlapping chunks.

A text above ``chunk_chars`` is cut into chunks that any task can encode. Neighbouring
chunks overlap around a place where a character that is not blank is followed by a blank. No
token of a byte-level vocabulary spans such a place, and what follows it is split alike
whatever came before, so it is a stable boundary. Where the text has none near the
intended cut, the overlap widens until it holds one, to the end of the text if need be.
Letters followed by a full stop or comma of Chinese and Japanese are such places too, as
these texts have few blanks.

Both encodings of an overlap report their token offsets at stable boundaries; they are
spliced at the first offset that both have. A missing common offset fails the job, so no
wrong count can pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.llm.common import shuffle_partitions, texts_of
from routewise.llm.tokens import ByteTokenizer, load_tokenizer
from routewise.sources.scratch import stored

_STABLE = re.compile(r"\S(?=[ \n])|[^\W\d_](?=[。、，！？；：])")
_BOUNDARIES = "array<struct<at:long,tokens:long>>"


def chunks(text: str, chunk_chars: int, overlap: int) -> Iterator[tuple[int, str]]:
    """(first character, text) of chunks that overlap around stable boundaries."""
    start = 0
    while len(text) - start > chunk_chars:
        cut = _STABLE.search(text, start + chunk_chars)
        if cut is None:
            break
        yield start, text[start : cut.end() + overlap]
        start = max(start + 1, cut.end() - overlap)
    yield start, text[start:]


def stable_boundaries(text: str, start: int, tokenizer: ByteTokenizer, overlap: int):
    """Token count of a chunk, and tokens before each stable boundary near its two ends."""
    ends = np.cumsum(tokenizer.widths[tokenizer.ids(text)])
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    offsets = np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))

    def near(low: int, high: int) -> list[dict]:
        at = np.array([m.end() for m in _STABLE.finditer(text, max(0, low), high)], np.int64)
        if not len(at):
            return []
        tokens = np.searchsorted(ends, offsets[at - 1])
        met = ends[np.minimum(tokens, len(ends) - 1)] == offsets[at - 1]
        return [{"at": start + int(a), "tokens": int(t) + 1} for a, t in zip(at[met], tokens[met])]

    return len(ends), near(0, 2 * overlap), near(len(text) - 2 * overlap, len(text))


def count_tokens(docs: DataFrame, tokenizer_path: str, *, chunk_chars: int = 32_768, overlap: int = 256) -> DataFrame:
    """n_bytes (UTF-8) and n_tokens of every whole text, one row per document.

    Counts equal those of the ``tokenizers`` library for the whole text without added
    tokens. Null and empty texts have 0 of both; repeated rows are counted one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in texts_of(batch.column("text"), 64):
                rows = []
                for row, text in enumerate(texts, first):
                    size = len(text.encode())
                    if len(text) <= chunk_chars:
                        rows.append((row, size, len(tokenizer.ids(text)), None, None))
                    else:
                        rows += [(row, size, None, start, part) for start, part in chunks(text, chunk_chars, overlap)]
                at, size, tokens, start, part = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(at)),
                        pa.array(size, pa.int64()),
                        pa.array(tokens, pa.int64()),
                        pa.array(start, pa.int64()),
                        pa.array(part, pa.string()),
                        batch.column("row").take(pa.array(at)),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "start", "part", "row"],
                )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            found = [
                stable_boundaries(text, start, tokenizer, overlap)
                for text, start in zip(batch.column("part").to_pylist(), batch.column("start").to_pylist())
            ]
            tokens, head, tail = zip(*found) if found else ((), (), ())
            place = pa.list_(pa.struct([("at", pa.int64()), ("tokens", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["row", "doc_id", "n_bytes", "start"]).columns, pa.array(tokens, pa.int64()), pa.array(head, place), pa.array(tail, place)],
                ["row", "doc_id", "n_bytes", "start", "tokens", "head", "tail"],
            )

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    counted = stored(numbered.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, start long, part string, row long"), "token_counts")
    parts = (
        counted.where("part is not null")
        .repartition(shuffle_partitions(docs.sparkSession), "row", "start")
        .mapInArrow(encode, f"row long, doc_id {kind}, n_bytes long, start long, tokens long, head {_BOUNDARIES}, tail {_BOUNDARIES}")
    )
    order = Window.partitionBy("row").orderBy("start")
    at = lambda places: F.transform(places, lambda p: p["at"])
    tokens_at = lambda places, place: F.get(F.filter(places, lambda p: p["at"] == place), F.lit(0))["tokens"]
    before, after = F.lag("tail").over(order), F.lead("head").over(order)
    spliced = (
        parts.withColumns({"before": before, "after": after})
        .withColumns(
            {
                "first": F.get(F.array_intersect(at("before"), at("head")), F.lit(0)),
                "last": F.get(F.array_intersect(at("tail"), at("after")), F.lit(0)),
            }
        )
        .select(
            "row",
            "doc_id",
            "n_bytes",
            F.when(F.col("after").isNull(), F.col("tokens")).otherwise(tokens_at("tail", F.col("last"))).alias("to"),
            F.when(F.col("before").isNull(), 0).otherwise(tokens_at("head", F.col("first"))).alias("from"),
        )
    )
    aligned = F.coalesce(F.col("to") - F.col("from"), F.raise_error(F.lit("chunks without a common boundary")).cast("long"))
    long_texts = spliced.groupBy("row", "doc_id", "n_bytes").agg(F.sum(aligned).alias("n_tokens"))
    return counted.where("part is null").select("doc_id", "n_bytes", "n_tokens").union(
        long_texts.select("doc_id", "n_bytes", "n_tokens")
    )
