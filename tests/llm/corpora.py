"""Small corpora for testing the text operators. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "vé", "ung", "osh", "pi", "ré", "dax"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  leading and trailing  \n\n",
    "no break  em 　 wide\u0085 next\x1c sep    end",
    "I'll say it's 12,345.6% done... they'RE 'quoted' !!'s",
    "日本語のテキスト 😀👍🏽 ΑΣ İstanbul ǅ é \x00 nul",
    "<|endoftext|> inside",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace; ``None`` yields no words."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def create_documents_df(spark, rows, clashing=()):
    """Create a three-partition DataFrame of ``(doc_id, text)`` rows, with an extra column per name in ``clashing``."""
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    columns |= {name: pa.array(["extra"] * len(rows), pa.string()) for name in clashing}
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def sort_rows(rows) -> list[tuple]:
    """Return the rows of an iterable or DataFrame as tuples, in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def uses_python_worker(df) -> bool:
    """Return whether the DataFrame's physical plan has an operator that runs in a Python worker."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
