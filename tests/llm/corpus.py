"""Small test corpora. All texts, toxic terms and credentials are synthetic."""

import random
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterloom.llm.inputs import SCHEMAS
from meterloom.sources.tables import create_small_dataframe, table_path
from tests.builders import make_df

SYLLABLES = "ka to mi ren sul dor fen ia os ut lem bri".split()
WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)]
TOXIC_WORDS = ["grobnak", "zwerch", "plonkwit"]

# Edge cases: unusual whitespace, control characters, multiple scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "  two  words  ",
    "no break   em space 　 wide \x1c \x85 controls\0 here",
    "Größe ÉCOLE İstanbul ΟΔΟΣ привет мир 한국어 日本語の文 😀😀 é ́mark",
    "it's   we'll I'M 'tis 12345 3.14 a--b ((x)) $#* <b> | &%",
    "<|endoftext|> a <|endoftext|><|endoftext|>b\n <|endoftext|> <|startoftext|> <s> </s> <0x41>",
    "Yes.No,maybe;so:what?!really...\nNext\n\nlast.'s a.\u0301\nb\n",
    "line\nline\nline\r\n \n \nline",
    "a" * 700 + " " * 70 + "=" * 300,
]


def generate_text(seed: int, n_words: int, vocabulary: list[str] = WORDS) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    weights = [1 / (rank + 10) for rank in range(len(vocabulary))]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


def mutate_text(
    text: str, seed: int, n_edits: int, new_words: list[str] = WORDS
) -> str:
    """Return the text with random word insertions and substitutions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [rng.choice(new_words)]
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    """Build a three-partition DataFrame, using dict keys or zero-based positions as doc ids."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def write_corpus(data_dir: Path, **records: list[dict]) -> str:
    """Write all corpus tables to a directory and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        df = create_small_dataframe(
            SparkSession.active(), records.get(name, []), schema
        )
        pq.write_table(df.toArrow(), table_path(str(data_dir), name))
    return str(data_dir)
