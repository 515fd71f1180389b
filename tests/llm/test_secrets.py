"""Secret scans on texts with credentials that are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard

from dimflow.llm import secrets
from tests.llm import corpus

PLAIN = 'password = "hunter2hunter2"'  # made up
KEY = "AKIA" + "EXAMPLEEXAMPLE42"  # made up


def plain_findings(text: str) -> list[tuple[int, str, int, int]]:
    """The three patterns applied literally, failing matches dropped afterwards."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [("assign access hex".split()[kind], start, end) for start, kind, end in sorted(found)]


ODD = [
    PLAIN, "é " + PLAIN + " " + KEY, "secret = token: abcdefgh", "ToKeN:'abc' apikey==x.y/z-_", "ſecret=abcdefgh",
    "AKIA AKIAAKIA" + "A" * 20, "0123456789abcdef" * 4 + "g" + "a" * 23, "token=" + "ab" * 16, "password:\n abcdefgh",
]


def test_plain_findings_match_the_patterns(spark):
    texts = [*ODD, *corpus.texts(), "x" * 50_000 + " " + PLAIN + " y" * 50_000]
    table = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, spans string, n_hex int")
    rows = {r.doc_id: r for r in secrets.scanned(table).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = plain_findings(text or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        counts = [sum(f[0] == kind for f in found) for kind in ("assign", "access", "hex")]
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == counts
        assert set(filter(None, listed.split(","))) <= set(rows[i].spans.split(","))
        assert rows[i].complete


b64 = lambda data: base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()
escaped = lambda text: "".join(f"\\u{ord(c):04x}" for c in text)
LAYERS = {
    "url": lambda t: quote(t, safe=""),
    "every byte": lambda t: "".join(f"%{b:02X}" for b in t.encode()),
    "url twice": lambda t: quote(quote(t, safe=""), safe=""),
    "unicode": escaped,
    "hex bytes": lambda t: "".join(f"\\x{b:02x}" for b in t.encode()),
    "entities": lambda t: "".join(f"&#{ord(c)};" for c in t),
    "base64": b64,
    "url-safe base64": lambda t: base64.urlsafe_b64encode(t.encode()).decode().rstrip("="),
    "wide base64": lambda t: b64(t.encode("utf-16-le")),
    "wrapped base64": lambda t: base64.encodebytes((t + " padding" * 20).encode()).decode(),
    "gzip": lambda t: b64(gzip.compress(t.encode())),
    "zlib": lambda t: b64(zlib.compress(t.encode())),
    "bz2": lambda t: b64(bz2.compress(t.encode())),
    "xz": lambda t: b64(lzma.compress(t.encode())),
    "zstd": lambda t: b64(zstandard.compress(t.encode())),
    "gzip in gzip": lambda t: b64(gzip.compress(gzip.compress(t.encode()))),
    "five deep": lambda t: b64(quote(b64(gzip.compress(escaped(b64(t)).encode())), safe="")),
}


@pytest.mark.parametrize("name", LAYERS)
def test_secrets_are_found_in_every_layer(name):
    hidden = LAYERS[name](PLAIN + " " + KEY)
    text = f"Some prose; {hidden} and more."
    plain, found, complete = secrets.all_findings(text)
    assert complete and {kind for kind, _, _ in found} >= {0, 1}
    for _, start, end in set(found) - set(plain):
        assert 12 <= start < end <= 12 + len(hidden.rstrip())


def test_spans_are_traced_to_the_encoded_characters():
    text = "é " + quote("näme x; " + PLAIN + "; ü", safe=" ;")
    [(kind, start, end)] = secrets.all_findings(text)[1]
    assert (kind, text[start:end]) == (0, 'password %3D %22hunter2hunter2')
    inside = "x" * 30 + " ü " + KEY + " " + "y" * 30
    text = "see " + b64(inside)
    [(_, start, end)] = [s for s in secrets.all_findings(text)[1] if s[0] == 1]
    first, last = len(inside[: inside.index(KEY)].encode()), len(inside[: inside.index(KEY) + 20].encode())
    assert (start, end) == (4 + first * 4 // 3, 4 - (-last * 4 // 3))


def test_a_key_name_before_an_encoded_value_counts():
    text = "token: " + "".join(f"%{b:02x}" for b in b"abcdefgh")
    assert secrets.all_findings(text)[:2] == ([], [(0, 0, len(text))])


def test_endless_and_huge_layers_come_to_an_end(monkeypatch):
    # An opener that gives back what it was given stands for an archive that holds itself.
    monkeypatch.setattr(secrets, "OPENERS", (((b"LOOP",), lambda data, room: data),))
    assert secrets.all_findings(b64("LOOP" * 9))[1:] == ([], True)
    monkeypatch.undo()
    monkeypatch.setattr(secrets, "LEAST_ROOM", 1 << 16)
    bomb = b64(gzip.compress(b"a " * (1 << 20)))
    assert secrets.all_findings(PLAIN + " " + bomb)[1:] == ([(0, 0, 26)], False)


def test_prose_holds_no_secrets(spark):
    for text in corpus.texts():
        assert secrets.all_findings(text or "")[:2] == ([], [])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.scanned(empty).collect() == []
    nameless = spark.createDataFrame([(None, PLAIN), (2**53 + 1, None)], "doc_id long, text string")
    assert {(r.doc_id, r.spans) for r in secrets.scanned(nameless).collect()} == {(None, "assign:0:26"), (2**53 + 1, "")}
