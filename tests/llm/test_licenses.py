import math
import random
import re

import pytest

from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    collect_by_id,
    documents,
    apply_random_edits,
    create_dataframe,
    random_text,
    with_conflicting_columns,
)
from viewtide.llm.license_templates import (
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
    phrase_template,
)
from viewtide.llm.licenses import STRETCH, scan_licenses


def brute_force_license_matches(text, templates):
    words = alphanumeric_words(text)
    tokenized_templates = [alphanumeric_words(template.text) for template in templates]
    stride = math.ceil(STRETCH * max(map(len, tokenized_templates)))
    matches = []
    for template_index, (template, template_words) in enumerate(
        zip(templates, tokenized_templates)
    ):
        for start in range(0, len(words), 1 if template.verbatim else stride):
            if template.verbatim:
                containment = float(
                    words[start : start + len(template_words)] == template_words
                )
            else:
                containment = len(
                    set(words[start : start + 2 * stride]) & set(template_words)
                ) / len(set(template_words))
            if containment >= template.containment:
                matches.append((start, template_index, template.label, containment))
    return len(words), sorted(matches)


def assert_matches_brute_force(spark, texts, templates):
    actual = collect_by_id(
        scan_licenses(with_conflicting_columns(documents(spark, texts)), templates)
    )
    assert [(actual[i].n_words, actual[i].matches) for i in range(len(texts))] == [
        brute_force_license_matches(text, templates) for text in texts
    ]
    return [{match.label for match in actual[i].matches} for i in range(len(texts))]


def test_candidate_filters_keep_all_matching_blocks(spark):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(
            f"t{size}", random_text(rng, size, 40), rng.choice([0.5, 0.7, 0.9])
        )
        for size in range(2, 12)
    ]
    templates += [
        phrase_template("pair", "w1 w2"),
        phrase_template("stutter", "W3, w3"),
    ]
    texts = [
        random_text(rng, rng.randrange(120), rng.choice([5, 40, 80]))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, f"{random_text(rng, offset, 80)} {template.text}", 2)
        for template in templates
        for offset in range(1, 30, 4)
    ]
    assert len(
        set().union(*assert_matches_brute_force(spark, texts, templates))
    ) == len(templates)


def test_detects_license_names_and_edited_notices_at_any_offset(spark):
    rng = random.Random(1)
    name_mentions = [
        random_text(rng, offset) + "\nGNU General\nPublic-LICENSE"
        for offset in range(50, 125)
    ]
    edited_notices = [
        f"{random_text(rng, 77)} {apply_random_edits(rng, notice.text, 1)} {random_text(rng, 30)}"
        for notice in NOTICES
    ]
    near_misses = [
        "license mit",
        "cc, x by",
        "apache licenses",
        "m\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}t license",
    ]
    labels = assert_matches_brute_force(
        spark, name_mentions + edited_notices + near_misses + EDGE_CASE_TEXTS, TEMPLATES
    )
    expected = [{"gpl"}] * len(name_mentions) + [{notice.label} for notice in NOTICES]
    assert labels == expected + [set()] * len(near_misses + EDGE_CASE_TEXTS)


def test_duplicate_rows_and_null_ids_are_scanned_independently(spark):
    rows = [(1, "cc by cc by"), (1, "cc by cc by"), (1, "no"), (None, "cc by")]
    scanned_df = scan_licenses(
        create_dataframe(spark, rows, "doc_id long, text string")
    )
    assert collect_row_counts(scanned_df.selectExpr("doc_id", "size(matches)")) == {
        (1, 2): 2,
        (1, 0): 1,
        (None, 1): 1,
    }
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(documents(spark, []), [phrase_template("none", "?!")])
