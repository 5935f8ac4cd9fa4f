"""Queries that run each operator on a full input table with production parameters.

The tables are ``documents (doc_id, text, lang, source)``, ``labels (doc_id, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from emberline.llm import (
    bpe,
    contamination,
    language,
    main_text,
    near_duplicates,
    neighbours,
    sharding,
    token_files,
    toxicity,
    warc,
)
from emberline.llm.vocabulary import read_tokenizer
from emberline.sources.tables import read_table
from emberline.workspace import output_folder

SHARDS = 16
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans. The third marked ``held_out`` is excluded from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(3, 1)
    )
    predictions = language.identify_language(
        documents, language.fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.spans",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours (cosine, excluding self) of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings", spread=False)
    return neighbours.build_index(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), count=5
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read the records back."""
    folder = output_folder(spark, "warc", folder)
    warc.write_warc(read_table(spark, data_dir, "pages", spread=False), folder)
    records = warc.read_warc(spark, folder).filter(
        "record_type IS DISTINCT FROM 'warcinfo' OR fault IS NOT NULL"
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard threshold of 0.8."""
    return near_duplicates.jaccard_join(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the fifth marked ``held_out`` are excluded from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels", spread=False).filter(
        ~_is_held_out(5, 0)
    )
    scored = toxicity.score_toxicity(documents, toxicity.fit_lexicon(documents, labels))
    predicted = (col("toxicity.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(5, 0), "toxicity.score", predicted, "toxicity.terms"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    folder = output_folder(spark, "tokens", folder)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), folder, read_tokenizer(BYTE_TOKENIZER)
    )
    stored = token_files.read_token_files(spark, folder, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        read_tokenizer(WORD_TOKENIZER),
        packed=True,
    )
    digests = (
        "sha2(tokens.ids, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", "tokens.n_tokens", *digests)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item count and coverage."""
    documents, items = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    return contamination.flag_contaminated(documents, items)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    articles = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, balanced by row count and stratified by source."""
    content = coalesce("text", lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents", spread=False).select(
        "doc_id",
        "source",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(documents, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag documents assigned to ``fold`` by the CRC-32 of their id. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
