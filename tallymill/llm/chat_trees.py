"""Pack conversations into prefix trees so that a model processes shared prefixes only once.

Tokens are stored in depth-first order. Position ids and attention intervals give every token
exactly the context it would have in its standalone conversation.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lead,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.chat_template import ChatTemplate, TurnTokenizer
from tallymill.llm.corpus import prepare_for_text_join
from tallymill.operators.joins import lookup_join

_INTERVAL_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_NODE_FIELDS = [
    *_INTERVAL_FIELDS,
    ("parent", pa.int32()),
    ("ancestors", pa.list_(pa.struct(_INTERVAL_FIELDS))),
    ("n_conversations", pa.int32()),
]
_TREE_SCHEMA = pa.schema(
    [
        ("tree_id", pa.int64()),
        ("token_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("nodes", pa.list_(pa.struct(_NODE_FIELDS))),
        (
            "conversations",
            pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])),
        ),
    ]
)
_CONVERSATION_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("tree_id", pa.int64()),
        ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("loss_text", pa.string()),
    ]
)
_MAX_BATCH_LENGTH = 2**18


def build_prefix_trees(
    turns_df: DataFrame,
    vocabulary: dict[bytes, int],
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 8192,
    group_size: int = 256,
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_ids``, ``position_ids`` and ``loss_mask`` have one entry per token. ``nodes`` has one
    entry per turn: its ``start`` and exclusive ``end``, its ``parent`` (-1 for the root), the
    ``ancestors`` intervals that its tokens attend to in addition to their own turn, and
    ``n_conversations``, the number of conversations that include it, for use as a loss weight.
    ``conversations`` maps each ``conv_id`` to its last ``node``. ``tree_id`` is the smallest
    ``conv_id`` in the tree.

    When a tree would exceed ``max_tokens``, a new tree is started that repeats the shared turns.
    A conversation over the limit gets its own tree and is never truncated. When far more than
    ``group_size`` conversations share a prefix, they are split into groups of about that size, and
    trees are built per group.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept.
    A null role or text is treated as empty. Rows with a null ``conv_id`` and extra columns are
    ignored.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TurnTokenizer(template, vocabulary)
        groups = groupby(_rows(batches), lambda conversation: conversation["group"])
        trees = (
            tree
            for _, members in groups
            for tree in _iter_tree_rows(members, tokenizer, max_tokens)
        )
        yield from _to_record_batches(trees, _TREE_SCHEMA, "token_ids")

    clean_df = turns_df.where(isnotnull("conv_id")).select(
        col("conv_id").cast("bigint"),
        struct(isnull("turn").alias("is_null"), "turn").alias("place"),
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    sorted_turns = sort_array(collect_list(struct("place", "role", "text")))
    return (
        clean_df.join(
            prepare_for_text_join(_group_by_shared_prefix(clean_df, group_size)),
            "conv_id",
            "left",
        )
        .withColumn("group", coalesce("group", xxhash64("conv_id")))
        .repartition("group")
        .groupBy("group", "conv_id")
        .agg(
            transform(sorted_turns, lambda turn: turn.dropFields("place")).alias(
                "turns"
            )
        )
        .sortWithinPartitions("group", "turns", "conv_id")
        .mapInArrow(build_trees, from_arrow_schema(_TREE_SCHEMA))
    )


def decode_conversations(
    trees_df: DataFrame,
    vocabulary: dict[bytes, int],
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Reconstruct each conversation from the trees, using its last token's attention context.

    Returns ``conv_id``, ``tree_id``, the ``formatted`` text, the ``turns`` parsed from it, and
    ``loss_text``, the unescaped text selected by the loss mask.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TurnTokenizer(template, vocabulary)
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        rows = (
            row for tree in trees for row in _conversations(tree, tokenizer, template)
        )
        yield from _to_record_batches(rows, _CONVERSATION_SCHEMA, "formatted")

    return trees_df.select(*_TREE_SCHEMA.names).mapInArrow(
        decode_batches, from_arrow_schema(_CONVERSATION_SCHEMA)
    )


def _group_by_shared_prefix(turns_df: DataFrame, group_size: int) -> DataFrame:
    """Assign a ``group`` to each ``conv_id`` whose first turn is shared, using only hashes.

    Conversations are grouped by their first turn unless more than ``group_size`` share it. In that
    case, the conversations under the deepest such hot prefix are bucketed by their next turn, so
    that those with longer common prefixes stay together.
    """
    turn_window = Window.partitionBy("conv_id").orderBy("place", "content")
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    prefixes_df = (
        turns_df.select("conv_id", "place", xxhash64("role", "text").alias("content"))
        .withColumn("depth", row_number().over(turn_window))
        .withColumn(
            "prefix", bit_xor(xxhash64("depth", "content")).over(cumulative_window)
        )
        .withColumn(
            "onward", coalesce(lead("prefix").over(turn_window), xxhash64("conv_id"))
        )
    )
    shared_prefixes_df = prefixes_df.groupBy("prefix").count().where("count > 1")
    group_key = xxhash64("prefix", pmod("onward", ceil(col("count") / group_size)))
    return (
        lookup_join(prefixes_df, shared_prefixes_df, ["prefix"])
        .where((col("depth") == 1) | (col("count") > group_size))
        .groupBy("conv_id")
        .agg(max_by(group_key, "depth").alias("group"))
    )


class _PrefixTreeBuilder:
    """Build a prefix tree from conversations added in sorted (depth-first) order."""

    def __init__(self) -> None:
        self.size = 0
        self._turns = []
        self._nodes = []
        self._path = []
        self._conversations = []

    def add(
        self, conv_id: int, turns: list[tuple[np.ndarray, np.ndarray]], num_shared: int
    ) -> None:
        """Add encoded turns, the first ``num_shared`` of which match the previous conversation."""
        del self._path[num_shared:]
        for token_ids, loss_mask in turns[len(self._path) :]:
            self._grow(token_ids, loss_mask)
        for node_index in self._path:
            self._nodes[node_index]["n_conversations"] += 1
        self._conversations.append((conv_id, self._path[-1]))

    def row(self) -> dict:
        token_arrays = map(np.concatenate, zip(*self._turns))
        values = (
            min(self._conversations)[0],
            *token_arrays,
            self._nodes,
            self._conversations,
        )
        return dict(zip(_TREE_SCHEMA.names, values))

    def _grow(self, token_ids: np.ndarray, loss_mask: np.ndarray) -> None:
        parent_index, ancestors = -1, []
        if self._path:
            parent_index = self._path[-1]
            parent_node = self._nodes[parent_index]
            ancestors, start = list(parent_node["ancestors"]), parent_node["start"]
            if ancestors and ancestors[-1][1] == start:
                start = ancestors.pop()[0]
            ancestors.append((start, parent_node["end"]))
        first_position = sum(end - start for start, end in ancestors)
        self._turns.append(
            (
                token_ids,
                first_position + np.arange(len(token_ids), dtype=np.int32),
                loss_mask,
            )
        )
        self._path.append(len(self._nodes))
        node = (self.size, self.size + len(token_ids), parent_index, ancestors, 0)
        self._nodes.append(
            {name: value for (name, _), value in zip(_NODE_FIELDS, node)}
        )
        self.size += len(token_ids)


def _iter_tree_rows(
    conversations: Iterable[dict], tokenizer: TurnTokenizer, max_tokens: int
) -> Iterator[dict]:
    builder = _PrefixTreeBuilder()
    prev_turns = []
    encoded_turns = []
    for conversation in conversations:
        turns, num_shared = conversation["turns"], 0
        while (
            num_shared < min(len(turns), len(prev_turns))
            and turns[num_shared] == prev_turns[num_shared]
        ):
            num_shared += 1
        prev_turns, encoded_turns[num_shared:] = turns, [
            tokenizer.encode(**turn) for turn in turns[num_shared:]
        ]
        num_new_tokens = sum(
            len(token_ids) for token_ids, _ in encoded_turns[num_shared:]
        )
        if (
            builder.size
            and num_new_tokens
            and (not num_shared or builder.size + num_new_tokens > max_tokens)
        ):
            yield builder.row()
            builder = _PrefixTreeBuilder()
        builder.add(conversation["conv_id"], encoded_turns, num_shared)
    yield builder.row()


def _conversations(
    tree: pa.StructScalar, tokenizer: TurnTokenizer, template: ChatTemplate
) -> Iterator[dict]:
    token_ids, position_ids, loss_mask = (
        np.asarray(tree[name].values)
        for name in ("token_ids", "position_ids", "loss_mask")
    )
    for conversation in tree["conversations"].as_py():
        node = tree["nodes"][conversation["node"]].as_py()
        intervals = (*node["ancestors"], node)
        indices = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in intervals]
        )
        indices = indices[np.argsort(position_ids[indices], kind="stable")]
        formatted = tokenizer.decode(token_ids[indices])
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "formatted": formatted,
            "turns": template.parse(formatted),
            "loss_text": template.unescape(
                tokenizer.decode(token_ids[indices][loss_mask[indices]])
            ),
        }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, sizing_column: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_length = [], 0
    for row in rows:
        buffer.append(row)
        buffered_length += len(row[sizing_column])
        if buffered_length >= _MAX_BATCH_LENGTH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_length = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
