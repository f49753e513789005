"""Small synthetic corpora and helpers for the text operator tests."""

import random
import re
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.llm.function_words import FUNCTION_WORDS
from tallyhouse.sources.dataset import table_path
from tests.support import sample_dir, create_df

# Column names the operators use themselves, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "a b base_failed bucket classes component_id count digest fingerprint ids kept length n_words "
    "offset phrase range rare row row_key score seed size start toxic verdicts word words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!!",
    "  Leading and trailing  \n",
    "It's\u00a0 ÉTÉ,  ΟΔΟΣ. İ ß 漢字 😀 e\u0301 \u2003 \x1c\x00\x7f ▁ end<|endoftext|>.\n\n\nNext",
    "same line\nsame line\n \n \nsame line\r\nother",
    "a a a a a a a a",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def generate_prose(
    seed, length, lang="en", syllables="ta ri mo ken ul sa vi den lo pe"
):
    """Generate random sentences in which about 40% of the words are function words of `lang`."""
    rng, words = random.Random(seed), []
    for _ in range(length):
        pseudoword = "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        word = (
            rng.choice(FUNCTION_WORDS[lang].split()[:12])
            if rng.random() < 0.4
            else pseudoword
        )
        starts_sentence = not words or "." in words[-1]
        words.append(
            (word.title() if starts_sentence else word)
            + rng.choice([" "] * 24 + [". ", ".\n"])
        )
    return "".join(words).strip()


def edge_case_rows():
    """Return edge-case and very long texts, a duplicate row, an id with two texts and a null id."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (2**62, generate_prose(0, 30_000)),
        (50, "w" * 3000),
    ]
    return [
        *rows,
        (60, generate_prose(1, 80)),
        (60, generate_prose(1, 80)),
        (61, "one"),
        (61, "two"),
        (None, "none"),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (id, text) or (id, text, lang) rows, adding all CLASHING_COLUMNS."""
    rows = [(*row, None)[:3] for row in rows]
    docs_df = create_df(
        spark, "doc_id bigint, text string, lang string", rows
    ).repartition(num_partitions)
    return docs_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("clash")))


@cache
def sample_rows(scale, table_name="documents"):
    return pq.read_table(table_path(sample_dir(scale), table_name)).to_pylist()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
