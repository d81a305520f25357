"""Convert raw documents to token ids: filter, remove exact and near duplicates, mix sources and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous one and is materialized before the next begins. All but
the last return the columns of `documents`. In every stage, texts are processed in full regardless of
length, null ids sort last, null is treated as a regular source, extra columns are passed through, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.corpus import stage
from rosterlake.llm.exact_dedup import DigestIndex
from rosterlake.llm.jaccard import JaccardJoin
from rosterlake.llm.mixing import mix_sources
from rosterlake.llm.pieces import encode_pieces
from rosterlake.llm.quality import filter_quality
from rosterlake.llm.queries import PIECE_MODEL, read_documents, build_default_mixture
from rosterlake.llm.vocabularies import get_tokenizer_path
from rosterlake.session import build_session
from rosterlake.storage.scratch import create_scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts fail; duplicate rows get the same result."""
    return filter_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per distinct text, ignoring whitespace. Null and empty texts compare equal."""
    return DigestIndex(spark, create_scratch_folder(spark, "digest-index")).deduplicate(
        docs, "documents"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard similarity >= 80% on 5-word shingles).

    Texts without words match nothing and are kept, but duplicate rows are still removed.
    """
    return JaccardJoin(width=5, percent=80).deduplicate(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the default mixture; each source's last may be truncated.

    Texts without words are excluded, and duplicate rows count separately.
    """
    mixed = mix_sources(docs, build_default_mixture(docs), epoch_column=None)
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece `ids` and token count. Null text has no tokens."""
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name).read()
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
