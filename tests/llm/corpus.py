"""Small synthetic corpora. All words, labels and toxic terms in these tests are fictional."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ".split()
# Synthetic edge cases: null, whitespace, Unicode, special tokens and long input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "\x00 nul\x1f and\x85 next\xa0line\u2003 space\u3000 wide \ufeff mark",
    "ΟΔΟΣ İstanbul Straße e\u0301 \u0301 ǅ 𝒜𝒷 😀 😀",
    "日本語のテキスト、空白なし。" * 40,
    "it's <|endoftext|> a<|startoftext|>b </s> <s> 'll ' s 1 23 456 ▁ ▁x ",
    "x" * 5_000,
]


def words(count: int, seed: int) -> list[str]:
    """Generate `count` random words of two to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    """Generate a string of `count` random words."""
    return " ".join(words(count, seed))


def apply_random_edits(original: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy with `num_edits` random word substitutions, insertions and deletions."""
    rng, edited = random.Random(seed), list(original)
    for index in sorted(rng.sample(range(len(original)), num_edits), reverse=True):
        new_word = f"other{rng.randrange(10**9)}"
        edited[index : index + 1] = rng.choice(
            [[new_word], [new_word, edited[index]], []]
        )
    return edited


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with operator internals."""
    colliding_columns = (
        "id score kept row_key document group length ids sequence_id host label".split()
    )
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in colliding_columns])


def labels(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, quality, toxic) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")
