"""License scans against a plain search of every phrase and every block, on made-up documents."""

from __future__ import annotations

import random
import re

from cabwise.llm.licenses import BASE_LABELS, NOTICES, PHRASES, license_report, scan_licenses
from tests.llm.samples import documents, texts


def _words(text):
    lowered = (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text):
    words, found = _words(text), set()
    for label, phrase in PHRASES:
        p = _words(phrase)
        found |= {(label, True, i, 1.0) for i in range(len(words)) if words[i:i + len(p)] == p}
    reach = max(len(_words(t)) for _, t in PHRASES + NOTICES)
    for label, notice in NOTICES:
        wanted = set(_words(notice))
        for start in range(0, max(len(words), 1), reach):
            part = len(wanted & set(words[start:start + 2 * reach])) / len(wanted)
            if part >= 0.8:
                found.add((label, False, start, part))
    return len(words), found


def test_equals_a_plain_search(spark):
    rng = random.Random(5)
    rows = texts(4, 30)
    pieces = [t for _, t in PHRASES + NOTICES] + ["MIT. License", "gnu general\npublic LICENSE", "cc by cc by", "mit  licenses", "xmit license"]
    for k in range(80):
        words = [rng.choice(pieces) if rng.random() < 0.15 else rng.choice(["the", "license", "gnu", "mit", "software", "été", "a"]) for _ in range(rng.randint(1, 120))]
        rows.append((50 + k, " ".join(words)))
    for label, notice in NOTICES:  # notices with words left out, around the limit
        for share in (0.7, 0.78, 0.85, 0.95):
            rows.append((500 + len(rows), "word " * rng.randint(0, 90) + " ".join(w for w in notice.split() if rng.random() < share)))
    rows += [(9, "mit license " * 9_000), (10, "x" * 300_000 + " apache license"), (None, "cc-by"), (None, "cc-by")]
    clash = documents(spark, rows).withColumnsRenamed({"lang": "licenses", "source": "n_words"})
    got = {}
    for r in scan_licenses(clash).collect():
        got.setdefault(r.doc_id, []).append((r.n_words, {tuple(x) for x in r.licenses}))
    want = {}
    for doc, text in rows:
        want.setdefault(doc, []).append(_expected(text))
    assert got.keys() == want.keys()
    for doc in want:
        assert all(w in got[doc] for w in want[doc]), doc


def test_report(spark):
    text = "Under CC BY-NC, or the Apache License; see the GNU General Public License. Apache license."
    [row] = license_report(scan_licenses(documents(spark, [(1, text)]))).select("n_base", "first_word", "last_word", "base_labels", "labels", "score").collect()
    assert tuple(row) == (4, 1, 14, "apache,cc-by,gpl", "apache,cc-by,cc-by-nc,gpl", 1.0)
    [row] = license_report(scan_licenses(documents(spark, [(1, None)]))).select("n_words", "n_base", "first_word", "base_labels", "labels", "score").collect()
    assert tuple(row) == (0, 0, None, "", "", 0.0)
    assert set(BASE_LABELS) < {label for label, _ in PHRASES}


def test_empty_tables_and_no_notices(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert [r.licenses for r in scan_licenses(documents(spark, [(1, "mit license")]), [], []).collect()] == [[]]
