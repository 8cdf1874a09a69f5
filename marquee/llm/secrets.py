"""Finding secrets in texts, also those that only their surroundings give away.

Some secrets are plain by themselves: a value given to a name such as ``password``
(``assign``), an access key id (``access``), a long run of hexadecimal digits (``hex``).
They are always reported. Other strings are weak candidates, as most of their kind are
harmless: a named login (``login``), a random-looking string (``random``), an address
(``endpoint``).

A credential has several parts that stand together. The parts of each text are therefore
joined as intervals: two parts meet when they lie in the same scope, a stretch without a
blank line, and at most ``reach`` characters apart. A weak candidate is reported only
when it meets what completes it:

- a login meets a secret (``assign``, ``hex`` or ``random``),
- a random-looking string meets an identifier (``access`` or ``login``),
- an endpoint meets both an identifier and a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Kinds in the order in which spans with the same start are listed.
PLAIN = ("assign", "access", "hex")
WEAK = ("login", "random", "endpoint")
KINDS = PLAIN + WEAK

REACH = 300

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LOGIN = re.compile(r"""(?ai)\b(?:user(?:_?name|_?id)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Z0-9@+_.-]{2,}""")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
_MIXED = [re.compile(k) for k in ("[A-Z]", "[a-z]", "[0-9]")]
_ENDPOINT = re.compile(r"""(?ai)\b(?:[a-z][a-z0-9+]{1,15}://[A-Z0-9.-]+(?::[0-9]+)?|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Z0-9.:-]{3,})""")
_BLANK_LINE = re.compile(r"\n[^\S\n]*\n")

Span = tuple[int, int]


class _Parts:
    """Spans of a text that answer whether any of them touches a stretch."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = sorted(a for a, _ in spans), sorted(b for _, b in spans)

    def touch(self, low: int, high: int) -> bool:
        return bisect_left(self.starts, high) > bisect_right(self.ends, low)


def find_secrets(text: str, reach: int = REACH) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of every secret, by start and then by kind."""
    found = {
        "assign": [m.span() for m in _ASSIGN.finditer(text) if len(m[1]) >= 6],
        "access": [m.span() for m in _ACCESS.finditer(text)],
        "hex": [m.span() for m in _HEX.finditer(text)],
        "login": [m.span() for m in _LOGIN.finditer(text)],
    }
    # Without an identifier no weak candidate is complete.
    if found["access"] or found["login"]:
        found |= _completed(text, found, reach)
    else:
        del found["login"]
    rows = [(start, KINDS.index(kind), end) for kind, spans in found.items() for start, end in spans]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(rows)]


def _completed(text: str, found: dict[str, list[Span]], reach: int) -> dict[str, list[Span]]:
    """The weak candidates of a text that meet the parts that complete them."""
    plain = _Parts([span for kind in PLAIN for span in found[kind]])
    free = lambda spans: [s for s in spans if not plain.touch(*s)]
    weak = {"login": free(found["login"]), "random": free(m.span() for m in _RUN.finditer(text) if all(k.search(m[0]) for k in _MIXED)),
            "endpoint": free(m.span() for m in _ENDPOINT.finditer(text))}
    identifiers = _Parts(found["access"] + weak["login"])
    named = _Parts(weak["login"] + weak["endpoint"])
    weak["random"] = [s for s in weak["random"] if not named.touch(*s)]
    secrets = _Parts(found["assign"] + found["hex"] + weak["random"])
    breaks = [m.start() for m in _BLANK_LINE.finditer(text)]

    def meets(span: Span, parts: _Parts) -> bool:
        nth = bisect_right(breaks, span[0])
        low, high = breaks[nth - 1] if nth else 0, breaks[nth] if nth < len(breaks) else len(text)
        # Parts that end or begin right at the edge of the stretch count.
        return parts.touch(max(low, span[0] - reach - 1), min(high, span[1] + reach + 1))

    needs = {"login": [secrets], "random": [identifiers], "endpoint": [identifiers, secrets]}
    return {kind: [s for s in spans if all(meets(s, parts) for parts in needs[kind])] for kind, spans in weak.items()}


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@F.arrow_udf(from_arrow_type(_SPANS))
def _spans(texts: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")] for t in texts], _SPANS)


def secret_spans(text: Column | str) -> Column:
    """The secrets of a text as an array of ``kind``, ``start`` and ``end``, in characters.

    Every row is looked at by itself and as a whole, however long it is; equal texts get equal
    spans. Null and empty texts have none. As a column it leaves all others as they are.
    """
    return _spans(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))
