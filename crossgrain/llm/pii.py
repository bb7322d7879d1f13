"""Replace PII with surrogates that keep a corpus readable, using only built-in Spark functions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.functions.names import unique_column_name
from crossgrain.llm.pii_detection import (
    classify_mention,
    build_mention_pattern,
    extract_name_parts,
)
from crossgrain.llm.pii_surrogates import (
    generate_candidate,
    normalise_mention,
    format_surrogate,
)
from crossgrain.operators.lookup import Lookup
from crossgrain.sources.scratch import measure, stage

_ENTITY_KEYS = ["kind", "value"]
_ATTEMPTS_PER_PASS = 4
_FORMAT_PRESERVING_PASSES = 4
_MAX_PASSES = 24


def pseudonymise(documents: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace the PII in ``text`` and add ``n_entities`` and ``entities``.

    ``entities`` lists the ``kind`` and ``surrogate`` of each mention in order. Across the table,
    all variants of an entity get the same surrogate and different entities get different ones. No
    surrogate equals a real value in the table, except for given names, which are permuted within
    their script and gender. Null texts, empty texts and texts with no mentions are unchanged.
    Texts are never truncated, and duplicate rows are preserved.

    Args:
        key: the secret used to derive surrogates. Defaults to a digest of all entities, so reruns
            are deterministic and reproducing the mapping requires knowing every entity. Query plans
            expose the key, and staged tables contain the entities, until the application ends.
    """
    digest_col, parts_col, matches_col = (
        unique_column_name(documents, prefix) for prefix in ("digest", "parts", "found")
    )
    keyed_docs = documents.withColumn(digest_col, F.sha2("text", 256))
    mentions = stage(
        keyed_docs.select(
            digest_col, "text", extract_name_parts(F.col("text")).alias(parts_col)
        )
        .select(
            digest_col,
            parts_col,
            F.posexplode(
                F.regexp_extract_all("text", build_mention_pattern(F.col(parts_col)), 0)
            ),
        )
        .select(
            digest_col,
            F.when(F.col("pos") == 0, F.col(parts_col)).alias(parts_col),
            "pos",
            F.col("col").alias("mention"),
            classify_mention(F.col("col")).alias("kind"),
        )
        .withColumn("value", normalise_mention(F.col("kind"), F.col("mention")))
        .distinct()
    )
    surrogates = assign_surrogates(mentions.select(_ENTITY_KEYS).dropna(), key)
    formatted = format_surrogate(*map(F.col, ("kind", "mention", "surrogate")))
    sorted_entities = F.array_sort(F.collect_list(F.struct("pos", "entity")))["entity"]
    replacements = stage(
        Lookup(surrogates, _ENTITY_KEYS, stored=True)
        .attach(mentions, "left")
        .withColumn(
            "entity",
            F.struct("kind", F.coalesce(formatted, "mention").alias("surrogate")),
        )
        .groupBy(digest_col)
        .agg(
            F.max(parts_col).alias(parts_col),
            F.to_json(sorted_entities).alias(matches_col),
        )
    )

    matches = F.from_json(
        F.coalesce(matches_col, F.lit("[]")),
        "array<struct<kind: string, surrogate: string>>",
    )
    segments = F.split("text", build_mention_pattern(F.col(parts_col)))
    interleaved = F.zip_with(
        segments,
        "entities.surrogate",
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    text = F.when(F.col(matches_col).isNull(), F.col("text")).otherwise(
        F.array_join(interleaved, "")
    )
    entities = F.filter("entities", lambda match: match["kind"].isNotNull())
    entity_count = F.size(entities).cast("bigint")
    return (
        Lookup(replacements, [digest_col], stored=True)
        .attach(keyed_docs, "left")
        .withColumn("entities", matches)
        .withColumns({"text": text, "entities": entities, "n_entities": entity_count})
        .drop(digest_col, parts_col, matches_col)
    )


def assign_surrogates(entities: DataFrame, key: bytes | None = None) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    Each pass generates a few candidates per unassigned entity. Candidates that collide with a real
    value or an assigned surrogate are rejected (given names are exempt), and each remaining one
    goes to at most one entity. If a format's values are exhausted, longer surrogates are generated
    to keep them unique.
    """
    unique_entities = pending = stage(entities.distinct())
    digests = [F.bit_xor(F.xxhash64(F.lit(salt), *_ENTITY_KEYS)) for salt in range(4)]
    pending_count, digest = measure(
        unique_entities, rows=F.count("*"), digest=F.array(*digests)
    )
    key = str(digest).encode() if key is None else key
    reserved = unique_entities.toDF("kind", "surrogate")
    assignments = []
    for pass_index in range(_MAX_PASSES):
        first_attempt = pass_index * _ATTEMPTS_PER_PASS
        extra_length = max(0, pass_index + 1 - _FORMAT_PRESERVING_PASSES)
        attempts = F.explode(
            F.sequence(
                F.lit(first_attempt), F.lit(first_attempt + _ATTEMPTS_PER_PASS - 1)
            )
        )
        candidate = generate_candidate(
            key, F.col("kind"), F.col("value"), F.col("attempt"), extra_length
        )
        new_assignments = stage(
            pending.withColumn("attempt", attempts)
            .withColumn("surrogate", F.explode(F.array(candidate)))
            .join(
                reserved.filter(F.col("kind") != "given_name"),
                ["kind", "surrogate"],
                "anti",
            )
            .groupBy("kind", "surrogate")
            .agg(F.min(F.struct("attempt", "value")).alias("claim"))
            .groupBy("kind", "claim.value")
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assignments.append(new_assignments)
        pending_count -= new_assignments.count()
        if not pending_count:
            return reduce(DataFrame.union, assignments)
        pending = stage(pending.join(new_assignments, _ENTITY_KEYS, "anti"))
        reserved = reserved.union(new_assignments.select("kind", "surrogate"))
    raise RuntimeError(f"no free surrogate was found for {pending_count} entities")
