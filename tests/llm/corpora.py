"""Small test corpora. All texts, IDs and addresses are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caselake.sources.literals import create_literal_df

Document = tuple[int | None, str | None]

# Names of the operators' intermediate and output columns, used to test for name collisions.
CONFLICTING_COLUMNS = (
    "row_key key line digest score statistics fingerprint component component_id keeper spans words start length "
    "n_lines n_words blocks bucket shard part tie draw label row count position rule verdict lang_pred"
).split()


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "set TOKENIZER_DIR to the folder of the tokenizer files",
            allow_module_level=True,
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[Document]:
    """Return documents covering null and extreme IDs, null, blank and very long texts, and duplicate rows and IDs."""
    shared_text = generate_text(1, 40)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, shared_text),
        (903, shared_text),
        (903, shared_text),
        (903, generate_text(2, 30)),
        (904, f"{generate_text(2, 30)}\n{shared_text.upper()}"),
        (905, "Ünï ÉCOLE\u00a0x\u2003y 漢字 🙂 \x00 \x1c\x85 a\u0301"),
        (906, "one"),
        (907, "two words"),
        (908, generate_text(3, 70_000)),
        (909, f"{generate_text(3, 70_000)} and more"),
        (910, "ha " * 3000),
        (911, "ha " * 20),
        (912, "x" * 20_000),
        (-(2**63), shared_text),
        (2**63 - 1, shared_text),
    ]


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of documents with extra columns likely to cause name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
            num_partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "odd name"]}
    )
