"""BPE tokenization that encodes text shared between documents only once.

Content-defined chunking with a rolling hash splits a passage into the same chunks wherever it
appears. Spark finds the duplicate chunks, encodes each from one source document and joins the
token ids to all other occurrences. Chunk boundaries can fall inside words, so the text around each
boundary is re-encoded in a window that grows until its tokens are consistent with both sides.

The texts are compressed and shuffled once. Both steps that need them reuse that shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import map_rows, map_slices
from ratelake.llm.codec import WORD_START, Codec, make_worker_loader
from ratelake.llm.frames import store, unpack_documents
from ratelake.llm.text import RollingHash
from ratelake.operators.skew import salted_join

_HASH_WINDOW_BYTES = 32
_SLICE_BYTES = 4 << 20
_CHUNKS_SCHEMA = "chunks array<struct<chunk binary, start int, end int>>"


def encode(
    documents_df: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 1024,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids` and optionally `decoded`.

    The ids exactly match encoding the full text with the `tokenizers` library and the definition
    at `tokenizer_path`, without added special tokens, truncation or padding. `chunk_bytes`, the
    average chunk size, only affects performance. Null text is treated as empty and has no tokens,
    and texts of any length are encoded in full. Duplicate rows and null ids are preserved, and
    other columns are ignored.
    """
    get_codec = make_worker_loader(documents_df.sparkSession, Codec, tokenizer_path)
    # Make the join key non-nullable: an inferred null filter on one join prevents shuffle reuse.
    non_null_key = F.coalesce("row_key", F.lit(b""))
    keyed_df = unpack_documents(documents_df, id_col, text_col).withColumn(
        "row_key", non_null_key
    )
    # Texts are shuffled for the chunk joins; this halves the bytes written with Spark's own codec.
    packed = map_rows(
        keyed_df,
        _compress,
        ["data"],
        "packed binary, size int",
        keep=["row_key", "doc_id"],
    )

    split_chunks = partial(
        _content_defined_chunks, RollingHash(_HASH_WINDOW_BYTES), chunk_bytes
    )
    chunks_df = store(
        map_rows(keyed_df, split_chunks, ["data"], _CHUNKS_SCHEMA, keep=["row_key"])
    )
    chunks_df = chunks_df.select("row_key", F.inline("chunks"))
    encoded_chunks_df = (
        salted_join(
            chunks_df,
            _encode_shared_chunks(chunks_df, packed, get_codec),
            "chunk",
            "row_key",
        )
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("start", "end", "ids")).alias("known"))
    )

    def encode_documents(
        compressed_texts: list[bytes],
        sizes: list[int],
        shared_chunks: list[list | None],
    ) -> Iterator[tuple]:
        documents = [
            [*_split_into_pieces(*row)]
            for row in zip(map(_decompress, compressed_texts, sizes), shared_chunks)
        ]
        unshared_ids = iter(
            get_codec().encode_all(
                [text for doc in documents for text, ids in doc if ids is None]
            )
        )
        for pieces in documents:
            pieces = [
                (text, next(unshared_ids) if ids is None else ids)
                for text, ids in pieces
            ]
            ids = (
                pieces[0][1]
                if len(pieces) == 1
                else merge_encoded_pieces(get_codec(), pieces)
            )
            ids = np.frombuffer(ids, get_codec().id_type).astype(np.int32)
            yield (
                (len(ids), ids, get_codec().decode(ids))
                if with_decoded
                else (len(ids), ids)
            )

    output_schema = (
        "n_tokens long, token_ids array<int>" + ", decoded string" * with_decoded
    )
    return _map_compressed(
        packed.join(encoded_chunks_df, "row_key", "left"),
        encode_documents,
        "known",
        output_schema,
        ["doc_id"],
    )


def decode(
    encoded_df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, including special tokens, returning `doc_id` and `decoded`.

    A null array decodes to null, and an empty array to an empty string.
    """
    get_codec = make_worker_loader(encoded_df.sparkSession, Codec, tokenizer_path)
    ids_df = encoded_df.select(
        F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids")
    )

    def decode_ids(ids: list[int] | None) -> tuple[bytes | None]:
        return (None if ids is None else get_codec().decode(np.array(ids, np.int32)),)

    return map_rows(ids_df, decode_ids, ["ids"], "decoded string", keep=["doc_id"])


def merge_encoded_pieces(codec: Codec, pieces: Iterable[tuple[str, bytes]]) -> bytes:
    """Merge independently encoded pieces into the token ids of the full text.

    At each boundary, the window from the previous word start to the next one is re-encoded. Ids
    outside the window are reused if those inside match encoding each half of the window on its
    own. A piece with no word start, or with mismatched ids, extends the window.
    """
    merged_ids, window = [], ""
    for text, ids in pieces:
        first_match = WORD_START.search(text)
        if first_match:
            tail_start = text.rfind(" ")
            while not WORD_START.match(text, tail_start):
                tail_start = text.rfind(" ", 0, tail_start)
            head = text[: first_match.start()]
            tail = text[tail_start:]
            head_ids = codec.encode(head)
            tail_ids = codec.encode(tail)
            if ids.startswith(head_ids) and ids.endswith(tail_ids, len(head_ids)):
                merged_ids.append(codec.encode(window + head) if window else head_ids)
                merged_ids.append(ids[len(head_ids) : len(ids) - len(tail_ids)])
                window = tail
                continue
        window += text
    return b"".join([*merged_ids, codec.encode(window)])


def _encode_shared_chunks(
    chunks_df: DataFrame, packed: DataFrame, get_codec: Callable[[], Codec]
) -> DataFrame:
    """Return the token `ids` of every `chunk` that occurs more than once."""
    source = F.min(F.struct("row_key", "start", "end")).alias("source")
    spans_df = (
        chunks_df.groupBy("chunk")
        .agg(F.count("*").alias("uses"), source)
        .filter(F.col("uses") > 1)
        .groupBy("source.row_key")
        .agg(
            F.collect_list(F.struct("chunk", "source.start", "source.end")).alias(
                "wanted"
            )
        )
    )

    def encode_spans(
        compressed_texts: list[bytes], sizes: list[int], spans: list[list[dict]]
    ) -> Iterator[tuple]:
        rows = zip(map(_decompress, compressed_texts, sizes), spans)
        data_by_chunk = {
            span["chunk"]: data[span["start"] : span["end"]]
            for data, doc_spans in rows
            for span in doc_spans
        }
        ids_by_chunk = dict(
            zip(
                data_by_chunk,
                get_codec().encode_all(
                    [data.decode() for data in data_by_chunk.values()]
                ),
            )
        )
        return (
            ([(span["chunk"], ids_by_chunk[span["chunk"]]) for span in doc_spans],)
            for doc_spans in spans
        )

    # Using the merge hint and keeping `doc_id` lets this join share a shuffle with the final join.
    source_docs_df = packed.join(spans_df.hint("merge"), "row_key")
    output_schema = "encoded array<struct<chunk binary, ids binary>>"
    encoded_df = _map_compressed(
        source_docs_df, encode_spans, "wanted", output_schema, ["doc_id"]
    )
    return encoded_df.select(F.inline("encoded")).dropDuplicates(["chunk"])


def _map_compressed(
    df: DataFrame, func: Callable, spans_col: str, output_schema: str, keep: list[str]
) -> DataFrame:
    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return batch["size"].to_numpy()

    return map_slices(
        df,
        func,
        ["packed", "size", spans_col],
        output_schema,
        keep,
        get_row_sizes,
        _SLICE_BYTES,
    )


def _split_into_pieces(
    data: bytes, shared_chunks: list[dict] | None
) -> Iterator[tuple[str, bytes | None]]:
    """Yield (text, ids) for each shared chunk and (text, None) for the remaining spans."""
    offset = 0
    for chunk in sorted(shared_chunks or (), key=lambda chunk: chunk["start"]):
        if chunk["start"] > offset:
            yield data[offset : chunk["start"]].decode(), None
        offset = chunk["end"]
        yield data[chunk["start"] : offset].decode(), chunk["ids"]
    if offset < len(data):
        yield data[offset:].decode(), None


def _content_defined_chunks(
    hasher: RollingHash, chunk_bytes: int, data: bytes | None
) -> tuple[list[tuple]]:
    """Split at UTF-8 character boundaries with a low rolling hash, subject to a minimum size."""
    data, boundaries = _sanitize_utf8(data), [0]
    min_chunk_bytes = max(1, chunk_bytes // 4)
    threshold = np.uint64(((1 << 64) - 1) // max(1, chunk_bytes - min_chunk_bytes))
    for start, hashes in hasher.blocks(data):
        for offset in (np.flatnonzero(hashes <= threshold) + start).tolist():
            if (
                offset - boundaries[-1] >= min_chunk_bytes
                and data[offset] & 0xC0 != 0x80
            ):
                boundaries.append(offset)
    spans = pairwise([*boundaries, len(data)] if data else [])
    return (
        [(xxhash.xxh3_128_digest(data[start:end]), start, end) for start, end in spans],
    )


def _sanitize_utf8(data: bytes | None) -> bytes:
    return (data or b"").decode(errors="replace").encode()


def _compress(data: bytes | None) -> tuple[bytes, int]:
    data = _sanitize_utf8(data)
    return pa.compress(data, "zstd", asbytes=True), len(data)


def _decompress(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True)
