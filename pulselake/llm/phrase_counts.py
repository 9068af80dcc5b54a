"""Exact counts of all frequent phrases in a corpus, stored as one count automaton per prefix range.

Each text shard is pre-aggregated into automata, so a phrase is shuffled once per shard regardless of its frequency.
The automata of a range are merged by summing their weights. With many ranges this takes several rounds, each
merging a bounded amount of data and splitting it further, so no task processes more than about one shard of data.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import broadcast_model
from pulselake.llm.columns import whole_text
from pulselake.llm.count_automaton import CountAutomaton, Phrases, union
from pulselake.llm.phrase_shards import PrefixPartitioner, iter_shards
from pulselake.storage.scratch import Scratch

# A `part` is a group of consecutive ranges, and an `origin` identifies a subset of the map tasks that read the texts.
_AUTOMATON_DDL = "part BIGINT, origin BIGINT, automaton BINARY"
_AUTOMATON_SCHEMA = pa.schema(
    {"part": pa.int64(), "origin": pa.int64(), "automaton": pa.binary()}
)
_COUNTS_DDL = "path ARRAY<STRING>, count BIGINT"
# A prefix is hot if its count reaches the average text bytes per range divided by this value.
_BYTES_PER_HOT_OCCURRENCE = 64
_MIN_HOT_OCCURRENCES = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings for phrase counting. They do not affect the resulting counts.

    Attributes:
        shard_bytes: Bytes of text per shard, and per range on average. A task needs about 40 times as much memory.
        fan_out: Number of parts an automaton is split into per round.
        sample_bytes: Approximate bytes of text sampled to detect hot prefixes, which also bounds their number.
    """

    shard_bytes: int = 4 * 2**20
    fan_out: int = 256
    sample_bytes: int = 4 * 2**20


@dataclass(frozen=True)
class PhraseCounts:
    """Materialized `automata` and the `ranges` they cover. A `path` is a language followed by a phrase's words."""

    automata: DataFrame
    ranges: Broadcast

    def listed(self) -> DataFrame:
        """Return every stored `path` with its `count`."""

        def expand_automata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for automaton in _deserialize_automata(batch):
                    yield from _to_counts_table(union([automaton])).to_batches()

        return self.automata.mapInArrow(expand_automata, _COUNTS_DDL)

    def look_up(self, paths: DataFrame) -> DataFrame:
        """Return the `count` of each distinct requested `path`. Unknown, null and empty paths are omitted.

        The requested paths of each range are compiled into an automaton and composed with the stored one.
        """
        partitioner = self.ranges

        @F.arrow_udf("BIGINT")
        def get_range_ids(requested: pa.Array) -> pa.Array:
            return pa.array(partitioner.value.of(Phrases.of_lists(requested)))

        def look_up_counts(requested: pa.Table, stored: pa.Table) -> pa.Table:
            phrases = Phrases.of_lists(requested["path"].combine_chunks())
            counts = next(_deserialize_automata(stored), None)
            return _to_counts_table(
                phrases.automaton().compose(counts) if counts else phrases[:0]
            )

        requested = (
            paths.select("path")
            .filter("size(path) > 0 AND forall(path, word -> word IS NOT NULL)")
            .distinct()
        )
        by_range = requested.withColumn("range", get_range_ids("path")).groupBy("range")
        stored = self.automata.selectExpr("part AS range", "automaton").groupBy("range")
        return by_range.cogroup(stored).applyInArrow(look_up_counts, _COUNTS_DDL)


def count_phrases(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> PhraseCounts:
    """Count phrases of up to `max_words` words in `text` per `lang`, keeping those seen at least `min_count` times.

    ASCII letters are lowercased. Words are delimited by spaces and tabs, and phrases never span a line break or any
    of . , ; : ! ? Overlapping occurrences and duplicate rows are all counted. A null language becomes 'und'.
    """
    spark = documents.sparkSession
    language = F.make_valid_utf8(F.coalesce("lang", F.lit("und")))
    texts = documents.select(language.alias("lang"), whole_text().alias("text"))
    total_bytes = documents.agg(
        F.zeroifnull(F.sum(F.octet_length("text"))) + 1
    ).first()[0]
    partitioner = PrefixPartitioner(ceil(total_bytes / sharding.shard_bytes))
    if partitioner.count > 1:
        fraction = min(sharding.sample_bytes / total_bytes, 1.0)
        hot_threshold = max(
            ceil(
                fraction * total_bytes / partitioner.count / _BYTES_PER_HOT_OCCURRENCE
            ),
            _MIN_HOT_OCCURRENCES,
        )
        single_range_partitioner = broadcast_model(spark, PrefixPartitioner(1))
        hot_prefixes = _build_range_automata(
            texts.sample(fraction, seed=0),
            single_range_partitioner,
            1,
            max_words,
            hot_threshold,
            sharding,
        ).toArrow()
        partitioner = PrefixPartitioner(
            partitioner.count, next(_deserialize_automata(hot_prefixes), None)
        )
    broadcast_partitioner = broadcast_model(spark, partitioner)
    automata = _build_range_automata(
        texts, broadcast_partitioner, partitioner.count, max_words, min_count, sharding
    )
    return PhraseCounts(Scratch(spark).keep(automata), broadcast_partitioner)


def _build_range_automata(
    texts: DataFrame,
    partitioner: Broadcast,
    num_ranges: int,
    max_words: int,
    min_count: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Return one row per non-empty range, holding the automaton of its frequent phrases."""
    ranges_per_part = 1
    while ranges_per_part * sharding.fan_out < num_ranges:
        ranges_per_part *= sharding.fan_out
    automata = _build_shard_automata(
        texts, partitioner, ranges_per_part, max_words, sharding.shard_bytes
    )
    while ranges_per_part > 1:
        ranges_per_part //= sharding.fan_out
        automata = _merge_and_split_automata(
            automata, partitioner, num_ranges, ranges_per_part
        )
    return _merge_and_split_automata(automata, partitioner, num_ranges, 1, min_count)


def _build_shard_automata(
    texts: DataFrame,
    partitioner: Broadcast,
    ranges_per_part: int,
    max_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Build each shard's automata, one for every `ranges_per_part` ranges.

    All shards of a task share one origin, so a retried task sends the same totals to the same shuffle keys.
    """

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin = TaskContext.get().partitionId() % ranges_per_part
        for phrases, range_ids in map(
            partitioner.value.deal, iter_shards(batches, max_words, shard_bytes)
        ):
            yield from _serialize_automata(
                phrases.automata(range_ids // ranges_per_part), origin
            ).to_batches()

    return texts.mapInArrow(build_automata, _AUTOMATON_DDL)


def _merge_and_split_automata(
    automata: DataFrame,
    partitioner: Broadcast,
    num_partitions: int,
    ranges_per_part: int,
    min_count: int = 1,
) -> DataFrame:
    """Merge automata by part and origin, then split them into parts of `ranges_per_part` ranges and as many origins."""

    def merge_group(group: pa.Table) -> pa.Table:
        phrases = union([*_deserialize_automata(group)], min_count)
        return _serialize_automata(
            phrases.automata(partitioner.value.of(phrases) // ranges_per_part),
            group["origin"][0].as_py() % ranges_per_part,
        )

    return (
        automata.repartition(num_partitions, "part", "origin")
        .groupBy("part", "origin")
        .applyInArrow(merge_group, _AUTOMATON_DDL)
    )


def _serialize_automata(
    parts: Iterable[tuple[int, CountAutomaton]], origin: int
) -> pa.Table:
    rows = [
        {"part": part, "origin": origin, "automaton": automaton.to_bytes()}
        for part, automaton in parts
    ]
    return pa.Table.from_pylist(rows, _AUTOMATON_SCHEMA)


def _deserialize_automata(rows: pa.Table | pa.RecordBatch) -> Iterator[CountAutomaton]:
    return (
        CountAutomaton.from_bytes(serialized.as_py())
        for serialized in rows["automaton"]
    )


def _to_counts_table(phrases: Phrases) -> pa.Table:
    return pa.table({"path": phrases.as_lists(), "count": phrases.counts})
