"""Reports that run each operator over a directory of Parquet tables, with production settings.

``documents``      doc_id, text, lang, source
``labels``         doc_id, quality (0 or 1)
``benchmark``      item_id, text
``conversations``  conv_id, turn, role, text
``embeddings``     vec_id, embedding, label

Texts and spans are reported as digests, so that two runs can be compared cheaply.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from termloom.llm.batches import use_small_batches
from termloom.llm.chat import (
    PART_BYTES,
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
)
from termloom.llm.decontamination import find_benchmark_overlap
from termloom.llm.digests import digest_parts
from termloom.llm.exact_dedup import find_exact_duplicates
from termloom.llm.hard_negatives import mine_hard_negatives
from termloom.llm.language_id import LanguageModel, load_pieces
from termloom.llm.line_dedup import remove_repeated_lines
from termloom.llm.mixing import plan_mix
from termloom.llm.near_dedup import MinHash, find_near_duplicates
from termloom.llm.quality import QualityModel
from termloom.llm.quality_rules import apply_quality_rules
from termloom.llm.rows import unfold
from termloom.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from termloom.llm.sharding import shuffle_into_shards, write_shards
from termloom.llm.source_divergence import audit_sources
from termloom.runtime import (
    materialize_with_metrics,
    new_scratch_path,
    repartition_if_few_splits,
)
from termloom.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 24
QUALITY_THRESHOLD = 0.3
ROWS_PER_ANCHOR = 100
# Per-record overhead in a shard, in bytes, excluding the text.
_RECORD_BYTES = 8


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read a table from the data directory, selecting the given columns or all by default."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns or "*")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit the language identification model on the training split."""
    return LanguageModel.fit(documents.filter(~is_held_out()), load_pieces())


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and report which were removed.

    A run needs at least three lines or 50 characters, so a boilerplate line is removed but a single
    brace is kept.
    """
    return remove_repeated_lines(
        _read_texts(spark, data_dir), min_lines=3, min_chars=50
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(
        read(spark, data_dir, "documents", "doc_id", "text", "source"), SOURCE_WEIGHTS
    )
    repeats = expr("repeats + int(copy < n_extra)")
    expanded = unfold(plan.drop("key"), "n_rows").withColumn("repeats", repeats)
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return expanded.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled shards and report each document's position, as read back from the files."""
    sharded = shuffle_into_shards(read(spark, data_dir, "documents"), N_SHARDS)
    text = coalesce("text", lit(""))
    return write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id",
        (octet_length(text).cast("bigint") + _RECORD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and predict each document's probability of being high quality."""
    texts = _read_texts(spark, data_dir)
    labels = read(spark, data_dir, "labels").selectExpr("doc_id", "quality AS label")
    model = QualityModel.fit(texts, labels.filter(~is_held_out()))
    scored = repartition_if_few_splits(texts).select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def chat_digests(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Format conversations, and report sizes and digests from the parsed text and loss mask.

    Conversations larger than ``part_bytes`` are processed in parts, with no effect on the result.
    """
    template = ChatTemplate()
    masked_texts = extract_masked_texts(col("text"), col("loss_mask"), template)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = (
        format_conversations(turns, template, part_bytes=part_bytes)
        .withColumns(
            {"turns": template.parse("text"), "trained": array_join(masked_texts, "")}
        )
        .withColumn("spelt", array_join(lines, ""))
    )
    sizes = {
        "n_turns": size("turns").cast("bigint"),
        "loss_chars": length("trained").cast("bigint"),
        "formatted_chars": length("text").cast("bigint"),
    }
    digest_inputs = {"turns_sha256": "spelt", "loss_sha256": "trained"}
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )

    digests = {name: sha2(input_col, 256) for name, input_col in digest_inputs.items()}
    single_part = (
        parsed.filter("n_parts = 1").withColumns(sizes | digests).select(*columns)
    )
    parts, metrics = materialize_with_metrics(
        parsed.filter("n_parts > 1")
        .withColumns(sizes)
        .select(
            "conv_id",
            "part",
            *sizes,
            *(col(digest_inputs[name]).alias(name) for name in digest_inputs),
        ),
        n_rows=count("*"),
    )
    return (
        single_part.unionByName(digest_parts(parts, "conv_id"))
        if metrics["n_rows"]
        else single_part
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    benchmark = read(spark, data_dir, "benchmark")
    return find_benchmark_overlap(
        repartition_if_few_splits(_read_texts(spark, data_dir)), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using two-word shingles."""
    use_small_batches(spark)
    return find_near_duplicates(_read_texts(spark, data_dir), MinHash(shingle_words=2))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and its text digest."""
    groups = find_exact_duplicates(_read_texts(spark, data_dir), with_digests=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, counting and hashing the base kinds.

    Spans of the base kinds cover the full match, so an assignment's span starts at the name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [
        replace(rule, with_context=rule.kind in base_kinds) for rule in DEFAULT_RULES
    ]
    scanned = repartition_if_few_splits(_read_texts(spark, data_dir)).withColumn(
        "secrets", find_secrets("text", rules)
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and predict each document's most likely language."""
    documents = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    prediction = fit_language_model(documents).identify("text").alias("found")
    identified = repartition_if_few_splits(documents).select(
        "doc_id", is_held_out().alias("held_out"), prediction
    )
    return identified.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from others in its language and its overrepresented terms."""
    return audit_sources(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, distances from its language reference, and filter result."""
    documents = repartition_if_few_splits(
        read(spark, data_dir, "documents", "doc_id", "text", "lang")
    )
    return apply_quality_rules(documents).drop("text", "lang")


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all embeddings, using every hundredth as an anchor."""
    return mine_hard_negatives(embeddings, col("vec_id") % ROWS_PER_ANCHOR == 0)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents", "doc_id", "text")
