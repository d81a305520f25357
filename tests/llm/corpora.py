"""Small test corpora. All texts are synthetic, and any garbled text is intentional."""

import random

from pyspark.sql import functions as F

from tests.helpers import make_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "ßo", "ni", "dor"]
# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "identity",
    "size",
    "KEPT",
    "ids",
    "score",
    "n_tokens",
    "digest",
    "shard",
    "taken",
    "spans",
    "a.b`c",
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"edit{seed}x{edit}"][
            : rng.randint(0, 2)
        ]
    return " ".join(words)


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_DOCUMENTS = [
    *enumerate(
        [
            None,
            "",
            " ",
            " \t\n\x0b\x0c\r ",
            "x",
            "X",
            "two words",
            "Two\nWORDS",
            "É",
            "é",
            "\0",
            "a\u00a0b c",
        ]
    ),
    (20, LONG_TEXT),
    (21, apply_random_edits(LONG_TEXT, 1, 30)),
    (22, "z" * 3_000),
    (23, "z" * 700 + " " + "ab" * 400),
    (24, "spam and eggs " * 200),
    (25, "a line\n\n \na line\n \nanother line\na line\r\na line"),
    (
        26,
        "  <s> <|endoftext|>it's   \u2003 \u0085 ▁marked ▁ 𠮷野家 🙂 \ufffd 12345 \n\n  #tag 100% $5 | <b> & *  ",
    ),
    (27, "日本語の文には空白がありません。" * 40),
    (28, "gap" + " " * 67 + "gap"),
    (30, generate_text(1, 80)),
    (30, generate_text(1, 80)),
    (30, generate_text(2, 80)),
    (31, generate_text(1, 80).replace(" ", " \n")),
    (-(2**63), generate_text(3, 80)),
    (2**62, generate_text(3, 80)),
    (None, generate_text(3, 80)),
    (None, generate_text(4, 80)),
    (None, generate_text(4, 80)),
    (None, None),
]


def make_documents_df(spark, pairs, n_partitions=3):
    """Build a DataFrame from (id, text) pairs, with three source values (one null) and conflicting column names."""
    rows = [
        (doc_id, text, ["a", "b", None][len(text or "") % 3]) for doc_id, text in pairs
    ]
    docs_df = make_df(
        spark, "doc_id long, text string, source string", rows
    ).repartition(n_partitions)
    return docs_df.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def make_skewed_documents_df(spark, n_rows, hot_doc_id):
    """Build a skewed DataFrame with 16 partitions, where every third row is the same record."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(n_rows, numPartitions=16).select(
        F.when(is_hot, F.lit(hot_doc_id)).otherwise(F.col("id")).alias("doc_id"),
        F.concat(
            F.lit("text number "), F.when(is_hot, n_rows + 1).otherwise(F.col("id"))
        ).alias("text"),
    )


def make_parallel_session(spark):
    """Create a session with AQE and auto-broadcast joins disabled, so small tables are distributed like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def assert_input_columns_preserved(result_df, *added_columns):
    """Assert that the input columns come first and are unchanged, except those replaced by an added column."""
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_columns
    ]
    assert result_df.columns == [
        "doc_id",
        "text",
        "source",
        *passthrough_columns,
        *added_columns,
    ]
    assert {
        dtype for name, dtype in result_df.dtypes if name in passthrough_columns
    } == {"map<string,int>"}
