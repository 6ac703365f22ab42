"""Helpers for building small test corpora. All text here is synthetic."""

import random
import re

import pandas as pd

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "  two  spaces \n\n and lines\n",
    "ÀÉÎ straße ΣΊΣΥΦΟΣ İstanbul é Å",
    "no break em\u0085next\x1cfile line",
    "日本語のテキスト 🙂👩‍👩‍👧 \U0010ffff \x00 ▁mark",
    "it's we'll DON'T 12,345.6 #*$%&|<>",
    "a" * 3001,
    "ab " * 2000,
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random words, a third of them stop words. Different seeds share no passages."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 3 == 1:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(
            rng.choices("abcdefghiklmnoprstu", k=rng.randint(4, 8))
        ) + "." * (position % 12 == 11)

    return " ".join(map(generate_word, range(n_words)))


def make_texts_df(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def read_pandas_table(data_dir: str, table: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, representing nulls as None."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet").astype(object)
    return pdf.where(pdf.notna(), None)
