"""Named queries for the corpus operators. Each takes ``(spark, data_dir)`` and runs over a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    equal_null,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm import (
    decontamination,
    licenses,
    main_text,
    personal_data,
    pieces,
    sharding,
    simhash,
    tables,
    toxicity,
)
from tallyhouse.scratch import new_scratch_path

NUM_SHARDS = 8


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text.extract_main_text(tables.read_pages(spark, data_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the ``certain`` PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = personal_data.find_personal_data(
        tables.read_documents(spark, data_dir), personal_data.default_model(spark)
    )
    return pii_df.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    overlap_df = decontamination.find_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. The ``held_out`` quarter is a test set whose labels aren't trained on."""
    docs = tables.read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, tables.read_labels(spark, data_dir).filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts, and return each document's shard and slot."""
    sharded = sharding.write_shards(
        tables.read_documents(spark, data_dir),
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (octet_length(text_bytes) + 1).cast("long").alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of every document and report whether it round-trips to the original text."""
    vocabulary = pieces.load_vocabulary()
    decoded = pieces.decode(
        pieces.encode(tables.read_documents(spark, data_dir), vocabulary),
        vocabulary,
        output="decoded",
    )
    return decoded.select(
        "doc_id",
        "piece_ids",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        equal_null("decoded", "text").alias("lossless"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its connected component of near-duplicates."""
    groups = simhash.near_duplicate_groups(tables.read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, their most restrictive family, and the matched notices."""
    scanned = licenses.scan_licenses(tables.read_documents(spark, data_dir))
    license_names = array_join(
        sort_array(array_distinct(col("notices")["license"])), ","
    )
    return scanned.select(
        "doc_id", license_names.alias("licenses"), "family", "notices"
    )
