import random
import re

import pytest

from pricedock.llm.license_scan import LicenseIndex
from pricedock.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from pricedock.llm.queries import license_findings
from tests.comparing import assert_same_rows, evaluate
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
)

PHRASES = {
    b"mit license": "mit",
    b"apache license": "apache",
    b"general public license": "gpl",
}
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met"
)


def brute_force(doc_id: int, text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(b" ") + 1] == phrase.split()
    }
    offset_bounds = min(matches, default=None), max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *offset_bounds,
        ",".join(sorted(set(matches.values()))),
    )


@pytest.fixture(scope="module")
def labels_of(spark):
    index = LicenseIndex(
        create_documents_df(spark, enumerate(["the use of it and that", "in or with"]))
    )
    labels_col = index.scan("value")["matches"]["label"]
    return lambda texts: [
        set(labels) for labels in map(evaluate(spark, labels_col, texts).get, texts)
    ]


def test_license_name_findings_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    tokens = "MIT mit license LICENSE Apache general Public license élicense \0 _ - mit ".split(
        " "
    )
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "general public",
        "license",
        f"{LONG_TEXT} mit/license",
        "MİT license",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    create_documents_df(spark, rows, "found", "names").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    findings = license_findings(spark, str(tmp_path)).collect()

    assert_same_rows([row[:6] for row in findings], [brute_force(*row) for row in rows])
    assert all(
        row.labels == row.base_labels and row.score == bool(row.labels)
        for row in findings
    )


def test_every_template_matches_its_own_text(labels_of):
    actual = labels_of(
        [
            f"Some text. {template.wording}"
            for template in NAME_TEMPLATES + NOTICE_TEMPLATES
        ]
    )
    assert all(
        template.label in labels
        for template, labels in zip(NAME_TEMPLATES + NOTICE_TEMPLATES, actual)
    )


def test_fuzzy_match_requires_exact_key_phrases(labels_of):
    reworded = BSD.replace("source and", "source code and in").replace("that ", "")
    negated = BSD.replace("are permitted", "are not permitted")
    only_key_phrases = f"Redistribution and use {'x ' * 9} are permitted"
    assert labels_of([reworded, negated, only_key_phrases]) == [{"bsd"}, set(), set()]


def test_distinguishes_license_versions(labels_of):
    texts = [f"under the GNU General Public License, version {n}." for n in (2, 3, 4)]
    assert labels_of(texts) == [{"gpl", "gpl-2.0"}, {"gpl", "gpl-3.0"}, {"gpl"}]


def test_template_is_anchored_at_rarest_keyword(spark):
    for common_word, anchor in [("mit", 1), ("license", 0)]:
        index = LicenseIndex(
            create_documents_df(spark, [(1, common_word)]), NAME_TEMPLATES[:1]
        )
        assert index.patterns[0].anchor == anchor


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex(
            create_documents_df(spark, []), [LicenseTemplate("vague", "do as you like")]
        )
