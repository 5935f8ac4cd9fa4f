"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory containing ``documents``,
``labels`` and ``benchmark``. Every stage except the last filters rows and preserves the input schema.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.command import init_job, build_job_parser
from emberline.llm import bpe, contamination, language, near_duplicates, toxicity
from emberline.llm.queries import WORD_TOKENIZER
from emberline.llm.vocabulary import read_tokenizer
from emberline.sources.tables import read_table
from emberline.workspace import materialize, new_scratch_path, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labelled documents. Null and empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels", spread=False)
    return toxicity.drop_toxic(docs, toxicity.fit_lexicon(docs, labels))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no language learned from ``lang``: null text, no letters or an unseen script.

    Individual rows may have a null ``lang``. If it is null in every row, no languages are learned and all rows are kept.
    """
    model = language.fit_language_model(docs)
    return language.filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster. Rows with a null id are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return contamination.drop_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, decoded_sha256)`` for each row. Null or empty text produces no tokens."""
    encoded = bpe.round_trip(docs, read_tokenizer(WORD_TOKENIZER))
    return encoded.selectExpr(
        "doc_id",
        "tokens.n_tokens",
        "tokens.ids",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Results are written to ``output/<stage>``. Without ``output``, only the final result is kept, as a scratch table.
    """
    stage_paths = (
        {name: f"{output}/{name}" for name, _ in STAGES}
        if output
        else {STAGES[-1][0]: new_scratch_path(spark)}
    )
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables():
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), stage_paths.get(name))
    return docs


def main() -> None:
    parser = build_job_parser("corpus pipeline", __doc__.partition("\n")[0])
    parser.add_argument("archive")
    parser.add_argument("output", help="a new folder for the result of each stage")
    spark, args = init_job(parser, None)
    print(
        f"Kept {run(spark, args.archive, args.output).count()} documents in {args.output}"
    )


if __name__ == "__main__":
    main()
