"""Mix sources to target weights by sampling token blocks, using only built-in Spark functions.

1. Each source's documents are shuffled, concatenated and split into fixed-length blocks.
2. The number of slots allocated to each source is sampled for every output shard.
3. A source's slots, numbered across all shards, are mapped to its block indices by a pseudorandom
   permutation that changes each epoch. No block repeats until all blocks have been used.
4. The slots are joined to the blocks on source and index.

A token is a word: a run of characters other than ASCII whitespace.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossgrain.functions.names import named, unique_column_name
from crossgrain.llm.columns import (
    constant_array,
    permute_index,
    integer_divide,
    row_digest,
)
from crossgrain.llm.offsets import with_offset
from crossgrain.operators.lookup import Lookup
from crossgrain.session import get_shuffle_partitions
from crossgrain.sources.scratch import stage

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    Attributes:
        weights: a mapping from source to weight, where unlisted sources get 0; or a sequence that
            is cycled over the sources in code point order, nulls last.
        share: the size of the mixture, as a multiple of the total size of all sources.
        max_epochs: caps a source's target at this multiple of its size. The excess is redistributed
            to the other sources by weight until none exceeds its cap.
        block_words: the number of words in a block.
        shard_blocks: the number of blocks in an output shard.
        seed: controls all shuffling and sampling; a seed gives the same mixture on any cluster.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share) < 0:
            raise ValueError(
                "weights must be given, and no weight or share may be negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError("epochs, block length and shard length must be at least 1")


class Mixture:
    """A mixture of documents weighted by ``source``, planned from document sizes alone.

    Each source contributes its target, rounded to whole words. Only its last block and the block
    that reaches the target can be partial. A null source is treated like any other. Null or blank
    texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows count
    as separate documents. Empty input produces empty results.

    Attributes:
        sources: each source's ``rank``, ``source_size``, ``weight``, ``target`` and ``draws``.
        draws: the source ``rank``, ``block`` and ``words`` sampled per ``shard`` and ``slot``.
    """

    def __init__(self, documents: DataFrame, recipe: Recipe):
        self._documents, self._recipe = documents, recipe
        word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
        doc_sizes = stage(
            documents.select(
                self._row_key().alias("row"),
                F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("lot"),
                "doc_id",
                F.col("source").cast("string"),
                word_count.cast("bigint").alias("size"),
            )
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self.sources = stage(_with_draws(_with_targets(source_sizes, recipe), recipe))
        self._by_rank = Lookup(self.sources, ["rank"], stored=True)
        ranks = self.sources.select(row_digest("source").alias("key"), "rank")
        keyed_docs = doc_sizes.withColumn("key", row_digest("source"))
        ranked_docs = Lookup(ranks, ["key"], stored=True).attach(keyed_docs)
        self._wordless = ranked_docs.filter(F.col("size") == 0)
        non_empty_docs = ranked_docs.filter(F.col("size") > 0).select(
            "row", "lot", "doc_id", "rank", "size"
        )
        self._laid = with_offset(
            non_empty_docs, "start", *map(F.col, ("size", "rank", "lot", "row"))
        )
        self.draws = self._draw_blocks()

    def words_taken(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` counts the document's words in the mixture, including repeats.
        """
        sampled_counts = (
            self._pieces("left")
            .groupBy("rank", "start", "doc_id", "size")
            .agg(F.sum("length").alias("taken"))
            .drop("start")
        )
        empty_docs = self._wordless.select("rank", "doc_id", "size", F.lit(0))
        doc_stats = self._by_rank.attach(sampled_counts.union(empty_docs))
        return doc_stats.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks: ``shard``, ``slot``, ``source``, ``tokens`` and ``doc_ids``."""
        spans = (
            self._pieces("inner")
            .filter(F.col("length") > 0)
            .groupBy("row", "rank", "start")
            .agg(
                F.collect_list(F.struct("shard", "slot", "skip", "length")).alias(
                    "cuts"
                )
            )
        )
        texts = self._documents.select(
            self._row_key().alias("row"), "doc_id", "source", "text"
        )
        segments = (
            spans.join(texts.dropDuplicates(["row"]), "row")
            .withColumn("words", F.regexp_extract_all("text", F.lit(_WORD), 0))
            .select("start", "doc_id", "source", "words", F.inline("cuts"))
            .withColumn("tokens", F.slice("words", F.col("skip") + 1, F.col("length")))
        )
        sorted_segments = F.array_sort(
            F.collect_list(F.struct("start", "doc_id", "tokens"))
        )
        packed = segments.groupBy("shard", "slot", "source").agg(
            sorted_segments.alias("pieces")
        )
        output_columns = {
            "tokens": F.flatten("pieces.tokens"),
            "doc_ids": F.col("pieces.doc_id"),
        }
        return packed.withColumns(output_columns).drop("pieces")

    def whole_documents(self) -> DataFrame:
        """Return the mixture as whole rows, emitting a row each time its middle word is sampled."""
        key_col = unique_column_name(self._documents, "row")
        repeats_col = unique_column_name(self._documents, "repeats")
        midpoint_offset = integer_divide(F.col("size"), 2) - F.col("skip")
        counts = (
            self._pieces("inner")
            .filter((midpoint_offset >= 0) & (midpoint_offset < F.col("length")))
            .groupBy("row", "start")
            .count()
            .select(
                F.col("row").alias(key_col),
                F.col("count").cast("int").alias(repeats_col),
            )
        )
        unique_docs = self._documents.withColumn(
            key_col, self._row_key()
        ).dropDuplicates([key_col])
        repeat_expr = F.explode(F.array_repeat(F.lit(0), F.col(repeats_col)))
        return (
            unique_docs.join(counts, key_col)
            .withColumn(repeats_col, repeat_expr)
            .drop(key_col, repeats_col)
        )

    def _row_key(self) -> Column:
        other_columns = (
            named(name) for name in self._documents.columns if name.lower() != "text"
        )
        return row_digest(F.md5(F.col("text").cast("string")), *other_columns)

    def _shard_counts(self) -> DataFrame:
        """Count the slots per shard and source, with the source's total over earlier shards.

        Each block to be sampled gets a global index (``ticket``), and a permutation assigns these
        indices to shards. The counts are thus multinomial, conditioned on their totals meeting the
        targets. Independent sampling would be off by the square root of a source's block count.
        """
        shard_size = self._recipe.shard_blocks
        seed = F.lit(self._recipe.seed)
        last_index = F.col("first_ticket") + F.col("draws") - 1
        index_ranges = self.sources.filter(F.col("draws") > 0).select(
            "rank",
            "tickets",
            last_index.alias("last"),
            F.explode(F.sequence("first_ticket", last_index, F.lit(shard_size))).alias(
                "first"
            ),
        )
        index_sequence = F.sequence(
            "first", F.least("last", F.col("first") + shard_size - 1)
        )
        sample_indices = index_ranges.repartition(
            get_shuffle_partitions(index_ranges.sparkSession), "first"
        ).withColumn("ticket", F.explode(index_sequence))
        shard = integer_divide(
            permute_index(F.col("ticket"), F.col("tickets"), seed), shard_size
        )
        counts = sample_indices.groupBy(shard.alias("shard"), "rank").count()

        def exclusive_prefix_sum(partition_col: str, order_col: str) -> Column:
            return F.sum("count").over(
                Window.partitionBy(partition_col).orderBy(order_col)
            ) - F.col("count")

        return counts.withColumns(
            {
                "first_draw": exclusive_prefix_sum("rank", "shard"),
                "first_slot": exclusive_prefix_sum("shard", "rank"),
            }
        )

    def _draw_blocks(self) -> DataFrame:
        recipe = self._recipe
        seed = F.lit(recipe.seed)
        block_size = recipe.block_words
        counts = self._by_rank.attach(self._shard_counts(), skewed=False)
        slots = counts.repartition(
            get_shuffle_partitions(counts.sparkSession), "shard", "rank"
        )
        slots = slots.withColumn(
            "turn", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
        )

        size = F.col("source_size")
        sample_index = F.col("first_draw") + F.col("turn")
        blocks_per_epoch = _count_blocks(size, block_size)
        full_blocks = integer_divide(size, block_size)
        epoch = integer_divide(sample_index, blocks_per_epoch)
        index = sample_index % blocks_per_epoch
        # Keep the partial block last in each epoch so the running word count follows from the index.
        shuffled_index = permute_index(
            index, full_blocks, F.xxhash64(seed, "source", epoch)
        )
        block = F.when(index < full_blocks, shuffled_index).otherwise(index)
        remaining_words = (
            F.least(F.col("quota") - epoch * size, size) - index * block_size
        )

        remaining_slots = F.col("tickets") - F.col("shard") * recipe.shard_blocks
        slot = permute_index(
            F.col("first_slot") + F.col("turn"),
            F.least(remaining_slots, F.lit(recipe.shard_blocks)),
            F.xxhash64(seed, "shard"),
        )
        word_count = F.least(remaining_words, F.lit(block_size))
        return stage(
            slots.select(
                "shard",
                slot.alias("slot"),
                "rank",
                block.alias("block"),
                word_count.alias("words"),
            )
        )

    def _pieces(self, how: str) -> DataFrame:
        """Join documents to sampled blocks, adding word offset ``skip`` and overlap ``length``."""
        block_size = self._recipe.block_words
        doc_start = F.col("start")
        doc_end = doc_start + F.col("size")
        block_start = F.col("block") * block_size
        spanned_blocks = F.sequence(
            integer_divide(doc_start, block_size),
            integer_divide(doc_end - 1, block_size),
        )
        overlap_start = F.greatest(doc_start, block_start)
        overlap_end = F.least(doc_end, block_start + F.coalesce("words", F.lit(0)))
        return (
            self._laid.withColumn("block", F.explode(spanned_blocks))
            .join(self.draws, ["rank", "block"], how)
            .withColumn("skip", (overlap_start - doc_start).cast("int"))
            .withColumn(
                "length", F.greatest(overlap_end - overlap_start, F.lit(0)).cast("int")
            )
        )


def _count_blocks(word_count: Column, block_size: int) -> Column:
    return integer_divide(word_count + block_size - 1, block_size)


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return constant_array(map(float, weights), "double")[
            F.col("rank") % len(weights)
        ]
    weights_by_source = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        constant_array(weights_by_source, "string"),
        constant_array(weights_by_source.values(), "double"),
    )
    mapped_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _with_targets(source_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Add ``rank``, ``weight`` and ``target``. The global windows process one row per source.

    Targets are allocated by water-filling: sources reach their cap in order of cap-to-weight ratio.
    For each source, assume all earlier ones are capped and divide the remaining budget by the
    remaining weight. The maximum of these levels is the one at which redistribution converges.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = source_sizes.withColumn("rank", rank).withColumn(
        "weight", _source_weight(recipe.weights)
    )
    weight = F.col("weight")
    global_window = Window.partitionBy()
    cap = F.when(weight > 0, F.col("source_size") * recipe.max_epochs).otherwise(0)
    uncapped_window = Window.orderBy(F.try_divide(cap, weight).desc(), "rank")
    budget = F.sum("source_size").over(global_window) * recipe.share
    capped_words = F.sum(cap).over(global_window) - F.sum(cap).over(uncapped_window)
    level = F.try_divide(budget - capped_words, F.sum(weight).over(uncapped_window))
    target = F.least(cap.cast("double"), weight * F.max("level").over(global_window))
    return (
        weighted.withColumn("level", level).withColumn("target", target).drop("level")
    )


def _with_draws(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each source's word ``quota``, block count (``draws``) and global sample index range."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.col("quota")
    full_epoch_blocks = integer_divide(quota, size) * _count_blocks(
        size, recipe.block_words
    )
    return (
        sources.withColumn("quota", F.round("target").cast("bigint"))
        .withColumn(
            "draws", full_epoch_blocks + _count_blocks(quota % size, recipe.block_words)
        )
        .withColumn(
            "first_ticket", F.sum("draws").over(Window.orderBy("rank")) - F.col("draws")
        )
        .withColumn("tickets", F.sum("draws").over(Window.partitionBy()))
    )
