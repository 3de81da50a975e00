"""Credential detection by regex patterns and randomness scoring, using built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    exists,
    explode,
    expr,
    inline_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rinkhouse.llm.corpus import (
    beside_texts,
    checkpoint,
    get_document_texts,
    read_corpus,
)
from rinkhouse.llm.randomness import (
    RandomnessModel,
    generate_identifier_samples,
    generate_random_samples,
    train_randomness_model,
)
from rinkhouse.operators.joins import union_all

# Known patterns in tie-breaking order: a value assigned to a sensitive name, an access key id, a hex key.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM_KIND = "random"

_MIN_ASSIGNED_LENGTH = 6
_TOKEN = r"[A-Za-z0-9+/_-]{16,}"
# Excludes separator lines and padding, which are improbable under both Markov chains but aren't keys.
_MIN_DISTINCT_CHARS = 7


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = 16.0
) -> DataFrame:
    """Return each document's secrets as (`doc_id`, `spans`), where each span has a `kind`, `start` and `end`.

    Positions are zero-based code point offsets with an exclusive end. `SECRET_PATTERNS` matches may overlap. A token
    of 16 or more characters is reported as `random` if its model score is at least `min_bits` and no pattern span
    covers it. Spans are ordered by start and then by kind. Only matches are shuffled, never the full texts.

    Null and empty texts have no spans. Rows with a null id are dropped, rows are deduplicated by id, other
    columns are ignored, and empty input gives empty output.
    """

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, SECRET_PATTERNS["assign"], 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def looks_random(token: Column) -> Column:
        return (model.bits(token) >= min_bits) & (
            size(array_distinct(split(token, ""))) >= _MIN_DISTINCT_CHARS
        )

    patterns = SECRET_PATTERNS | {RANDOM_KIND: _TOKEN}
    validators = {"assign": has_min_value_length, RANDOM_KIND: looks_random}
    matched = get_document_texts(docs).withColumns(
        {
            kind: _matches(pattern, validators.get(kind, lambda _: lit(True)))
            for kind, pattern in patterns.items()
        }
    )
    all_matches = concat(
        *(
            _extract_matches_with_gaps(kind, rank, pattern)
            for rank, (kind, pattern) in enumerate(patterns.items())
        )
    )
    kind_window = Window.partitionBy("doc_id", "rank").orderBy("number")
    doc_window = Window.partitionBy("doc_id").orderBy("start", "rank")
    covered_until = F.max(
        when(col("passes") & (col("kind") != RANDOM_KIND), col("end"))
    ).over(doc_window)
    report_condition = (
        f"passes AND (kind <> '{RANDOM_KIND}' OR end > coalesce(covered_until, 0))"
    )
    return (
        matched.select("doc_id", inline_outer(all_matches))
        .repartition("doc_id")
        .withColumn("end", F.sum(col("gap") + col("length")).over(kind_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("covered_until", covered_until)
        .groupBy("doc_id")
        .agg(
            expr(
                f"sort_array(collect_list(struct(start, rank, end, kind)) FILTER (WHERE {report_condition})) AS found"
            )
        )
        .selectExpr(
            "doc_id",
            "transform(found, span -> struct(span.kind, span.start, span.end)) AS spans",
        )
    )


def _matches(pattern: str, validator) -> Column:
    """Return the length of each match in `text` and whether it passes `validator`."""
    matches = regexp_extract_all("text", lit(pattern), 0)
    return transform(
        matches,
        lambda match: struct(
            length(match).alias("length"), validator(match).alias("passes")
        ),
    )


def _extract_matches_with_gaps(kind: str, rank: int, pattern: str) -> Column:
    """Return each match of `kind` with the length of the gap before it, or an empty array if none passes validation."""

    def build_match_struct(pair: Column, index: Column) -> Column:
        match = pair[kind]
        gap = length(pair.gap).alias("gap")
        labels = lit(kind).alias("kind"), lit(rank).alias("rank"), index.alias("number")
        return struct(
            *labels, gap, match.length.alias("length"), match.passes.alias("passes")
        )

    gaps = F.slice(split("text", pattern), 1, size(kind)).alias("gap")
    matches_with_gaps = transform(arrays_zip(kind, gaps), build_match_struct)
    return when(exists(kind, lambda match: match.passes), matches_with_gaps).otherwise(
        array()
    )


def redact(docs: DataFrame, secrets: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Return (`doc_id`, `text`) with each contiguous range covered by `find_secrets` spans replaced by `mask`."""
    # With starts and ends sorted independently, the gaps from each end to the next start are exactly the uncovered text.
    gaps = expr("""filter(
            zip_with(array_prepend(sort_array(spans.end), 0), array_append(spans.start, length(text)),
                     (start, end) -> struct(start, end)),
            (gap, number) -> gap.start < gap.end OR number IN (0, size(spans)))""")
    fragments = transform(
        gaps,
        lambda gap: substring("text", (gap.start + 1).cast("int"), gap.end - gap.start),
    )
    return (
        get_document_texts(docs)
        .join(secrets, "doc_id")
        .select("doc_id", array_join(fragments, mask).alias("text"))
    )


def build_training_samples(docs: DataFrame, max_documents: int = 2_000) -> DataFrame:
    """Build training samples from an unlabelled corpus, using at most `max_documents` documents sampled by id hash.

    Random samples are the keys in those documents that match a known pattern, plus digests in common key formats.
    Non-random samples are the documents' alphabetic words and identifiers built from them, so the model learns the
    corpus's languages.
    """
    texts = get_document_texts(docs)
    sampled_ids = (
        texts.select("doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = checkpoint(texts.join(beside_texts(sampled_ids), "doc_id", "semi"))

    def extract_distinct(pattern: str, column_name: str) -> DataFrame:
        return sample.select(
            explode(regexp_extract_all("text", lit(pattern), 0)).alias(column_name)
        ).distinct()

    keys = extract_distinct(
        f"{SECRET_PATTERNS['access']}|{SECRET_PATTERNS['hex']}", "token"
    ).withColumn("is_random", lit(True))
    words = extract_distinct(
        r"(?<![A-Za-z0-9])[A-Z]?[a-z]{2,40}(?![A-Za-z0-9])", "word"
    )
    seeds = docs.sparkSession.range(max_documents, numPartitions=1).toDF("seed")
    numbers = seeds.select(col("seed").cast("string").alias("word"))
    # Each word is only a few bytes but takes dozens of Markov chain steps, so AQE would allocate too few tasks.
    words = words.unionByName(numbers).repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "word"
    )
    return union_all(
        [keys, generate_random_samples(seeds), generate_identifier_samples(words)]
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: a count per known pattern, a digest of those spans, and all spans as a string."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_corpus(spark, data_dir)
    pattern_spans_sql = f"filter(spans, span -> span.kind <> '{RANDOM_KIND}')"
    return find_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in SECRET_PATTERNS
        ),
        f"sha2({format_spans_sql(pattern_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
