"""Queries that run each corpus operator with production settings on a directory's `documents` table."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.corpus import sanitize_text
from rosterlake.llm.exact_dedup import DigestIndex
from rosterlake.llm.jaccard import JaccardJoin
from rosterlake.llm.mixing import MixtureConfig, plan_mix
from rosterlake.llm.pieces import decode_pieces, encode_pieces
from rosterlake.llm.prefix_sums import count_by_source
from rosterlake.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, evaluate_quality
from rosterlake.llm.repeats import SubstringDeduplicator
from rosterlake.llm.sharding import ShardLayout
from rosterlake.llm.token_counts import count_tokens
from rosterlake.llm.token_files import TokenFiles
from rosterlake.llm.toxicity import fit_lexicon, score_toxicity
from rosterlake.llm.vocabularies import get_tokenizer_path
from rosterlake.storage.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_TOKENS = 4_096
N_FOLDS = 5
N_SHARDS = 24
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the `documents` table, with `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def build_default_mixture(docs: DataFrame) -> MixtureConfig:
    """Configure a mixture 1.5x the corpus size, weighted by `SOURCE_WEIGHTS` and capped at two epochs per source."""
    return MixtureConfig(
        dict(zip(count_by_source(docs), cycle(SOURCE_WEIGHTS))), scale=1.5, max_epochs=2
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evaluated_df = evaluate_quality(read_documents(spark, sf_dir), measures=measures)
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count, near-duplicate count (Jaccard >= 85%) and connected component."""
    return JaccardJoin(width=4, percent=85).classes(read_documents(spark, sf_dir))


SIMILARITY_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS key
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y ON x.key = y.key AND x.doc_id <> y.doc_id GROUP BY a, b)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(origin) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and summarise each document's removed and kept bytes."""
    return (
        SubstringDeduplicator(width=50)
        .apply(read_documents(spark, sf_dir).select("doc_id", "text"))
        .select(
            "doc_id",
            (F.col("n_removed") + F.octet_length("kept_bytes")).alias("n_bytes"),
            "n_removed",
            F.size("spans").cast("long").alias("n_spans"),
            F.sha2("kept_bytes", 256).alias("kept_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted on the `labels` table with a 20% holdout."""
    docs = read_documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    ).eqNullSafe(0)
    return score_toxicity(docs, fit_lexicon(docs, labels.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the number of words sampled from it."""
    docs = read_documents(spark, sf_dir)
    return plan_mix(docs, build_default_mixture(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size; `slot` is its position in the shard.

    Assignment depends on byte sizes as well as the key, so `grown_shard` cannot be predicted and is null.
    """
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    layout = ShardLayout(spark, create_scratch_folder(spark, "slot-maps"))
    layout.rebalance(docs, N_SHARDS)
    return layout.number(
        docs.withColumn("text_crc32", F.crc32(sanitize_text("text").cast("binary")))
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL)
    return decode_pieces(
        encode_pieces(read_documents(spark, sf_dir), model_path), model_path
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == sanitize_text("text")).alias("round_trip"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the table using a new digest index and report which copy of each document is kept."""
    return DigestIndex(spark, create_scratch_folder(spark, "digest-index")).add(
        read_documents(spark, sf_dir), "documents"
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
WINDOW same AS (PARTITION BY text_sha256)"""


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files and read them back, returning each document's offset, token count and checksum."""
    files = TokenFiles(spark, create_scratch_folder(spark, "token-files"))
    files.write(
        read_documents(spark, sf_dir), get_tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    return files.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds a 4,096-token context."""
    return count_tokens(
        read_documents(spark, sf_dir), get_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
