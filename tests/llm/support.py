"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from knockwatch.llm.queries import TABLES
from tests.support import create_arrow_table, create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor bucket component count distance draw fingerprint group key label leaf marks matches n_words "
    "personal_data point repeats row_id score segment spaced text_key toxic variant votes weights words"
).split()
SYLLABLES = {
    "aa": "ka ke ki ko ku ta te ti to tu na ne ni".split(),
    "bb": "sch ein ung ber ach lich keit ver ö ß".split(),
    "cc": "да не ст ов ра ли ко ен пр ть".split(),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, in which short words recur most often."""
    rng = random.Random(f"{seed} {lang}")
    sentences = []
    while num_words > 0:
        length = min(rng.randint(4, 16), num_words)
        sentence = [
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        ]
        sentences.append(" ".join(sentence).capitalize() + "." + rng.choice("  \n"))
        num_words -= length
    return "".join(sentences).strip()


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, unusual characters, duplicate ids and duplicate rows."""
    shared = generate_text("shared", 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (
            5,
            "ÉCOLE e\u0301cole \u00a0 \U0001f600\U0001f600 漢字 İ \ufeff \x00 tab\tand\r\nbreak",
        ),
        (6, f"{generate_text(6, 30_000)} {shared}"),
        (7, "x" * 70_000),
        (8, shared),
        (8, shared),
        (8, generate_text(8, 25)),
        (-(2**63), generate_text(9, 30)),
        (2**63 - 1, f"{generate_text(9, 30)} {generate_text(8, 25)}"),
        (None, shared),
        (None, None),
    ]


def make_documents(spark, rows, clashing: bool = False):
    """Create a documents DataFrame with three partitions from ``(doc_id, text[, lang[, source]])`` tuples."""
    docs = create_df(spark, _pad_document_rows(rows), TABLES["documents"]).repartition(
        3
    )
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def write_corpus(folder, **tables) -> str:
    """Write every corpus table as Parquet; tables not provided are written empty."""
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        pq.write_table(
            create_arrow_table(
                _pad_document_rows(rows) if name == "documents" else rows, schema
            ),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def strings(texts) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())


def _pad_document_rows(rows) -> list[tuple]:
    return [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
