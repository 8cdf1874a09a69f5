"""Plain Python versions of what the corpus operators compute, and small documents to run them on."""

from __future__ import annotations

import re
from itertools import combinations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns whose names an operator might use itself.
CLASHING = DOCUMENTS + ", size long, row string, n long, key string, shard string, component_id string, length string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return SPACE.findall(text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    folded = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(folded) < width:
        return {tuple(folded)} if folded else set()
    return {tuple(folded[k:k + width]) for k in range(len(folded) - width + 1)}


def components(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def near_duplicates(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets = {k: shingles(t) for k, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return components(sets, links)


def odd_documents(spark):
    """Made-up rows with nulls, blanks, ties, repeats and columns with clashing names."""
    long = " ".join(f"word{k % 977}" for k in range(30_000))
    texts = [None, "", " \n\t ", "one", "a b c d", "A b C d", "é ü 漢字", long, long, "x" * 70_000, "line\nline\nline"]
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), 9, "r", 1, "k", "s", "c", "l") for k, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None,) * 12, (None, "one", None, None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, CLASHING)
