"""Look up corpus-wide statistics for every word window (n-gram), shuffling only a few bytes per window.

Documents are hash-partitioned into blocks of bounded size, and the window hash space is range-partitioned into the
same number of shards. A block sends each shard one packed array of requests for its distinct windows in that shard.
The shard receives all requests for a window and returns one packed array of responses in the same order, so neither
direction carries document ids or positions. Skew is bounded: a window that makes up a third of the corpus still
costs one request per block.

With very many shards, those arrays would shrink to single requests, so they are routed through relays instead. The
n blocks and n shards form sqrt(n) groups each, and one relay per pair of groups sorts its blocks' requests by shard.
Every task stays the size of a block and exchanges only sqrt(n) arrays.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from vitrine.llm.corpus import iter_texts, text_bytes
from vitrine.llm.hashing import mark_run_starts

BLOCK_BYTES = 6 << 20
MOST_DIRECT_BLOCKS = 1 << 15

_BLOCKS_PER_CORE = 4
_ROW_OVERHEAD_BYTES = 64
_MESSAGE_SCHEMA = "block int, shard int, entries binary"


@dataclass(frozen=True)
class Block:
    """The documents of one block, in a deterministic order independent of input order."""

    rows: pa.Table

    @property
    def doc_ids(self) -> pa.ChunkedArray:
        return self.rows["doc_id"]

    def texts(self) -> Iterator[bytes]:
        return iter_texts(self.rows["text"])


@dataclass(frozen=True)
class ShardResponses:
    """A DataFrame of packed shard responses, with the dtype needed to unpack them."""

    messages: DataFrame
    dtype: np.dtype


@dataclass(frozen=True)
class ShardExchange:
    """One request/response round between blocks and shards.

    ``ask`` takes a block and its responses from earlier exchanges. It returns window hashes in ascending order and
    one request per hash. ``reply`` takes all requests sent to a shard and returns one response per request.
    ``question`` and ``answer`` are the request and response dtypes.
    """

    ask: Callable[..., tuple[np.ndarray, np.ndarray]]
    question: np.dtype
    reply: Callable[[np.ndarray], np.ndarray]
    answer: np.dtype


class TextBlocks:
    """A corpus hash-partitioned into blocks. Texts are shuffled once per query, regardless of the number of passes."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self._texts = docs.select(
            col("doc_id").cast("long"), text_bytes().alias("text")
        )
        total_bytes = (
            self._texts.agg(F.sum(length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            math.ceil(total_bytes / block_bytes), _BLOCKS_PER_CORE * num_cores
        )

    def inquire(
        self, inquiry: ShardExchange, *prior_responses: ShardResponses
    ) -> ShardResponses:
        """Send every block's requests to the shards and return their responses."""
        shard_count = self.count
        group_size = math.isqrt(shard_count - 1) + 1
        use_relays = shard_count > MOST_DIRECT_BLOCKS

        def build_requests(block: Block, *responses: np.ndarray) -> pa.Table:
            hashes, requests = inquiry.ask(block, *responses)
            block_id = block.rows["block"][0].as_py()
            shard_ids = (hashes >> 32) * shard_count >> 32
            if not use_relays:
                return _build_request_messages(block_id, shard_ids, requests)
            relay_ids = block_id // group_size * group_size + shard_ids // group_size
            return _build_request_messages(
                block_id,
                relay_ids,
                np.rec.fromarrays([shard_ids, requests], dtype=_relay_dtype(inquiry)),
            )

        requests = self.apply(build_requests, _MESSAGE_SCHEMA, *prior_responses)
        return ShardResponses(
            (_query_shards_via_relays if use_relays else _query_shards)(
                requests, inquiry
            ),
            inquiry.answer,
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *responses: ShardResponses
    ) -> DataFrame:
        """Call ``func`` with each block and that block's response array from each of ``responses``."""
        block_id = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        # Re-alias the columns to disambiguate them from those of the earlier passes that produced the responses.
        blocks = (
            self._texts.select("*", block_id)
            .toDF("doc_id", "text", "block")
            .groupBy("block")
        )
        dtypes = [response.dtype for response in responses]

        def to_sorted_block(rows: pa.Table) -> Block:
            return Block(rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]))

        def apply_without_responses(rows: pa.Table) -> pa.Table:
            return func(to_sorted_block(rows))

        def apply_with_responses(rows: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("shard")
            arrays = [
                _unpack(messages.filter(pc.equal(messages["inquiry"], i)), dtype)
                for i, dtype in enumerate(dtypes)
            ]
            return func(to_sorted_block(rows), *arrays)

        if not responses:
            return blocks.applyInArrow(apply_without_responses, schema)
        tagged = [
            response.messages.withColumn("inquiry", lit(i))
            for i, response in enumerate(responses)
        ]
        return blocks.cogroup(
            reduce(DataFrame.union, tagged).groupBy("block")
        ).applyInArrow(apply_with_responses, schema)


def _query_shards(questions: DataFrame, inquiry: ShardExchange) -> DataFrame:
    def handle_requests(messages: pa.Table) -> pa.Table:
        return _build_response_messages(
            messages,
            inquiry.reply(_unpack(messages, inquiry.question)).astype(inquiry.answer),
        )

    return questions.groupBy("shard").applyInArrow(handle_requests, _MESSAGE_SCHEMA)


def _query_shards_via_relays(questions: DataFrame, inquiry: ShardExchange) -> DataFrame:
    """Route requests through relays, which act as a ``shard`` to the blocks and as a ``block`` to the shards."""

    def forward_requests(messages: pa.Table) -> pa.Table:
        entries = _unpack(messages.sort_by("block"), _relay_dtype(inquiry))
        entries = entries[np.argsort(entries["shard"], kind="stable")]
        return _build_request_messages(
            messages["shard"][0].as_py(), entries["shard"], entries["question"]
        )

    def route_responses(messages: pa.Table, response_messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("block")
        forward_order = np.argsort(
            _unpack(messages, _relay_dtype(inquiry))["shard"], kind="stable"
        )
        responses = np.empty(len(forward_order), inquiry.answer)
        responses[forward_order] = _unpack(
            response_messages.sort_by("shard"), inquiry.answer
        )
        return _build_response_messages(messages, responses)

    shard_responses = _query_shards(
        questions.groupBy("shard").applyInArrow(forward_requests, _MESSAGE_SCHEMA),
        inquiry,
    )
    return (
        questions.groupBy("shard")
        .cogroup(shard_responses.groupBy("block"))
        .applyInArrow(route_responses, _MESSAGE_SCHEMA)
    )


def _relay_dtype(inquiry: ShardExchange) -> np.dtype:
    return np.dtype([("shard", "<u4"), ("question", inquiry.question)])


def _build_request_messages(
    block: int, shard_ids: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Build one message from ``block`` for each consecutive run of entries with the same shard."""
    run_starts = np.flatnonzero(mark_run_starts(shard_ids))
    packed = pa.array(
        [_pack(chunk) for chunk in np.split(np.asarray(entries), run_starts)[1:]],
        pa.binary(),
    )
    routing_columns = {
        "block": np.full(len(run_starts), block, np.int32),
        "shard": shard_ids[run_starts].astype(np.int32),
    }
    return pa.table(routing_columns | {"entries": packed})


def _build_response_messages(messages: pa.Table, responses: np.ndarray) -> pa.Table:
    """Replace the requests in each message with the corresponding responses."""
    end_offsets = np.cumsum(pc.binary_length(messages["entries"]).to_numpy())
    bytes_per_request = end_offsets[-1] // len(responses)
    packed = pa.array(
        [
            _pack(chunk)
            for chunk in np.split(responses, end_offsets[:-1] // bytes_per_request)
        ],
        pa.binary(),
    )
    return messages.select(["block", "shard"]).append_column("entries", packed)


def _pack(entries: np.ndarray) -> bytes:
    """Serialize as byte planes (all first bytes, then all second bytes, ...) so unused bytes compress in the shuffle."""
    return (
        np.ascontiguousarray(entries)
        .view(np.uint8)
        .reshape(-1, entries.itemsize)
        .T.tobytes()
    )


def _unpack(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for payload in messages["entries"]
    ]
    return (
        np.ascontiguousarray(np.hstack(planes).T).view(dtype).ravel()
        if planes
        else np.empty(0, dtype)
    )
