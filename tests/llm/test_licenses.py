import random
from collections import Counter
from itertools import count

import pytest

from cytoweave.llm.license_notices import TEMPLATES, Notice
from cytoweave.llm.licenses import scan_licenses
from cytoweave.llm.queries import LICENSE_PHRASES
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    plain_words,
    make_random_text,
    count_rows_by,
    sliding_windows,
)


def brute_force_license_scan(text, phrases, templates, min_containment, min_tokens=8):
    words = plain_words(text)
    bigrams = sliding_windows(words, 2)
    phrase_matches = [
        (start, label)
        for label, phrase in phrases
        for start, ngram in enumerate(sliding_windows(words, len(plain_words(phrase))))
        if ngram[0] in phrase and list(ngram) == plain_words(phrase)
    ]
    candidates = []
    for label, template in templates:
        tokens = set(sliding_windows(plain_words(template), 2))
        stride = next(
            2**power for power in count() if 2**power >= len(plain_words(template))
        )
        for start in range(0, len(words), stride):
            common = tokens.intersection(bigrams[start : start + 2 * stride])
            if len(common) / len(tokens) >= min_containment and len(common) >= min(
                min_tokens, len(tokens)
            ):
                candidates.append(
                    (
                        start,
                        start + 2 * stride,
                        common,
                        label,
                        len(common) / len(tokens),
                    )
                )
    template_matches = {
        (
            start,
            label,
            containment,
            any(
                other_start < end and start < other_end and common < other_common
                for other_start, other_end, other_common, *_ in candidates
            ),
        )
        for start, end, common, label, containment in candidates
    }
    return len(words), tuple(sorted(phrase_matches)), tuple(sorted(template_matches))


def get_effective_labels(rows):
    return {
        doc_id: {label for _, label, _, overruled in matches if not overruled}
        for doc_id, _, _, matches in rows
    }


def test_real_notices_and_edge_cases_match_brute_force(spark):
    texts = [
        f"{make_random_text(i * 5, i)}\n{notice.text}.\n{make_random_text(30, 0)}"
        for i, notice in enumerate(TEMPLATES)
    ]
    texts += [
        "CC-BY cc by; All Rights\nReserved",
        "acc by ccby",
        "ends in cc",
        "by begins",
        "under the MIT license",
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    result = count_rows_by(scan_licenses(documents(spark, rows), LICENSE_PHRASES))
    expected_scans = (
        brute_force_license_scan(row[1], LICENSE_PHRASES, TEMPLATES, 0.75)
        for row in rows
    )
    assert result == Counter(
        (row[0], *expected) for row, expected in zip(rows, expected_scans)
    )
    labels = get_effective_labels(result)
    assert [labels[i] for i in range(len(TEMPLATES))] == [
        {notice.label} for notice in TEMPLATES
    ]


@pytest.mark.parametrize("share", [0.4, 0.7, 1.0])
def test_prefilters_keep_all_matching_blocks_among_near_misses(spark, share):
    rng = random.Random(1)
    templates = [
        Notice(f"t{i}", make_random_text(rng.randrange(2, 14), i, 5)) for i in range(12)
    ]
    rows = [(i, make_random_text(rng.randrange(120), 100 + i, 6)) for i in range(60)]
    expected = Counter(
        (doc_id, *brute_force_license_scan(text, [], templates, share, 1))
        for doc_id, text in rows
    )
    assert any(matches for *_, matches in expected)
    assert (
        count_rows_by(
            scan_licenses(documents(spark, rows), [], templates, share, min_tokens=1)
        )
        == expected
    )


def test_empty_input_empty_templates_and_notices_without_words(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    phrases_only_df = scan_licenses(
        documents(spark, [(1, "x CC BY")]), LICENSE_PHRASES, templates=()
    )
    assert set(count_rows_by(phrases_only_df)) == {(1, 3, ((1, "cc-by"),), ())}
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Notice("none", "...")])


def test_ignores_near_misses_and_prefers_most_specific_license(spark):
    # These notices are synthetic.
    no_derivatives = "It is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"
    expected = {
        no_derivatives: {"cc-by-nd"},
        "released under the MIT Press imprint": set(),
        "// SPDX-License-Identifier: MIT": {"mit"},
        "# SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl"},
        "Photo: CC BY-NC-ND 2.0": {"cc-by-nc-nd"},
        f"Text: CC BY-NC. {make_random_text(300, 1)} Photo: CC BY-NC-SA.": {
            "cc-by-nc",
            "cc-by-nc-sa",
        },
        f"the creative commons {make_random_text(40, 2)} house of commons attribution": set(),
    }
    labels = get_effective_labels(
        scan_licenses(documents(spark, list(enumerate(expected)))).collect()
    )
    assert [labels[i] for i in range(len(expected))] == list(expected.values())
