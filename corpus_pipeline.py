"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data directory) and processes the full output of the previous stage.
All but the last return the ``documents`` schema and drop any extra column, regardless of its name.
Nulls pass through unless a stage documents otherwise, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from meterloom.llm import jobs, packing
from meterloom.llm.cli import build_common_parser
from meterloom.llm.inputs import read_corpus_table
from meterloom.llm.jaccard import JaccardJoin
from meterloom.llm.secret_scan import SecretScanner
from meterloom.llm.shuffles import CORPUS_SPARK_CONF, scratch_tables, stored
from meterloom.llm.substrings import SubstringDedup
from meterloom.session import build_session
from meterloom.sources.filesystem import Folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on the labels in ``sf_dir``. Keep texts with no words."""
    scored_df = jobs.with_toxicity(docs.select(DOCUMENT_COLUMNS), sf_dir)
    return scored_df.filter("NOT is_toxic").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping each group's lowest id.

    Rows that share an id are reduced to one. Texts with no words and rows with a null id are kept.
    """
    jaccard_join = JaccardJoin(shingle_words=5, threshold=0.8)
    return jaccard_join.keep_one_per_group(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur under a lower id, and drop rows that lose every word."""
    deduped_df = SubstringDedup(window_words=50).remove_repeats(
        docs.select(DOCUMENT_COLUMNS)
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return _replace_changed_text(retained_df, col("n_removed") > 0, "kept_text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text. No rows are dropped."""
    docs = docs.select(DOCUMENT_COLUMNS)
    scanned_df = SecretScanner.for_corpus(docs).scan(docs, path="source")
    return _replace_changed_text(scanned_df, col("n_secrets") > 0, "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 4,096-token sequence.

    Null text is packed as empty text. ``packing.assemble_sequences`` concatenates the pieces.
    """
    return packing.pack_pieces(jobs.tokenize_with_checksums(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage by name, then write and return ``sequences``.

    A table is committed only once fully written, and existing tables are not recomputed. An
    interrupted run therefore resumes where it stopped, and new input needs a new output directory.
    """
    output_folder = Folder(spark, output_dir)
    assembly_stage = (
        "sequences",
        lambda spark, pieces, sf_dir: packing.assemble_sequences(pieces),
    )
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in [*STAGES, assembly_stage]:
        if not output_folder.exists(name):
            with output_folder.adding(name) as path:
                stage(spark, df, sf_dir).write.parquet(path, "append")
        df = spark.read.parquet(output_folder / name)
    return df


def get_stage_counts(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Count documents and characters in the input and in each cleaning stage's checkpoint."""
    tables = {"input": read_corpus_table(spark, sf_dir, "documents")}
    tables |= {
        name: spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[:-1]
    }
    agg_exprs = ("count(*) AS n_documents", "ifnull(sum(length(text)), 0) AS n_chars")
    stage_counts = (
        docs.selectExpr(f"{step} AS step", f"'{name}' AS stage", *agg_exprs)
        for step, (name, docs) in enumerate(tables.items())
    )
    return reduce(DataFrame.union, stage_counts).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print document and character counts per stage."""
    args = ArgumentParser(
        description=main.__doc__, parents=[build_common_parser()]
    ).parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        overrides=CORPUS_SPARK_CONF
    )
    run_with_checkpoints(spark, args.data, args.output)
    get_stage_counts(spark, args.data, args.output).show()


def _replace_changed_text(
    df: DataFrame, is_changed: Column, new_text_col: str
) -> DataFrame:
    """Update ``text`` and ``n_chars`` where ``is_changed`` is true, leaving other rows unchanged."""
    text = when(is_changed, col(new_text_col)).otherwise(col("text"))
    n_chars = when(is_changed, length(new_text_col)).otherwise(col("n_chars"))
    return df.withColumns({"text": text, "n_chars": n_chars}).select(DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
