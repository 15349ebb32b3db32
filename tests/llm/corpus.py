"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

# Synthetic languages: (syllables, stop words in descending order of frequency).
LANGUAGES = {
    "north": (
        "sk ar vik und fjor hei lund ør gaard sen nes tor bj ål",
        "og at det en til på som av",
    ),
    "south": (
        "ri co la zio ne mi tto gli ve sa pre bel lo cia",
        "di che il per una non con più",
    ),
    "east": (
        "ka shi mo ku ra yo tsu na mi zu ke ho wa ji",
        "no wa ga ni de to mo desu",
    ),
}

# Names that operators use for their own intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "row",
    "result",
    "key",
    "line",
    "numbers",
    "words",
    "seed",
    "node",
    "ids",
    "n",
    "count",
    "a.b",
]


def generate_text(seed: int, n_words: int = 120, language: str = "north") -> str:
    """Generate sentences in a synthetic language. The output is deterministic for a given seed."""
    rng = random.Random(f"{language}{seed}")
    syllables, stop_words = map(str.split, LANGUAGES[language])
    words, is_sentence_start = [], True
    for _ in range(n_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choices(stop_words, range(len(stop_words), 0, -1))[0]
            if rng.random() < 0.3
            else rare_word
        )
        punctuation = rng.choices(["", ",", "."], [12, 1, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = punctuation == "."
    return " ".join(words)


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions in ``text`` with placeholders."""
    positions = set(positions)
    return " ".join(
        f"{prefix}{pos}q" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, negative and duplicate IDs, and null, empty, blank, duplicate, unusual and long texts."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\r\x0b\x0c \n"),
        (None, None),
        (None, generate_text(-1, 40)),
        (1004, generate_text(-2, 40)),
        (1004, generate_text(-2, 40)),
        (1004, generate_text(-3, 40)),
        (
            -5,
            "İstanbul'S 文字列。 é    x 🙂🙂\x00 <|endoftext|> 3.14,,.\r\nΟΔΟΣ  end ",
        ),
        (2**62, "\n".join(generate_text(-4 - line, 100) for line in range(300))),
        (1005, "z" * 5000),
    ]


def create_partitioned_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows`` with up to three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with operators' intermediate columns, each set to the literal ``mine``."""
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ],
    )


def encode_with_reference_tokenizer(
    vocabulary_file: str, texts: Iterable[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
