"""All person names in these tests are synthetic: random pairings of common given and family names."""

import random

import pyarrow as pa
import pytest

from halfstar.llm.entities import find_mentions
from halfstar.llm.names import (
    NAME_GROUPS,
    NameSearch,
    iter_name_searches,
    find_ordinary_words,
)
from tests.llm.samples import make_docs_df, read_rows

GIVEN_NAMES = (
    "Aarav Abena Akira Bill Björn Chidi Dmytro Esra Giulia Grace Hamid Ingrid Jean-Luc Kevin Kwame Leila Margaret Mark "
    "Mateo Mei Ngozi Noor Oksana Pedro Rose Sanjay Siobhan Thandiwe Tomasz Wei Yuki Zoë"
).split()
FAMILY_NAMES = (
    "Abubakar Andersson Baker Brown Chatterjee Dubois Eze Fernández Haddad Ivanova Johnson Kowalczyk Lindqvist "
    "McAllister Müller Nakamura Nguyen O'Connor Okafor Papadopoulos Quispe Rossi Silva-Reyes Wilson Yılmaz Zhang"
).split()
NAME_FORMATS = ["{g} {f}"] * 6 + [
    "{g} {m} {f}",
    "{g} {m[0]}. {f}",
    "{g[0]}. {f}",
    "{g} van der {f}",
    "Dr. {f}",
    "{G} {F}",
]
SENTENCE_TEMPLATES = [
    "{} opened the meeting.",
    "The parcel went to {} by mistake.",
    "Yesterday {} moved house.",
    "Nobody had heard from {}.",
    "It is too early, {} said.",
    "Please return the keys to {}, who lives upstairs.",
    "Photograph: {}",
]
HARD_NEGATIVES = [
    "It was printed in the New York Times.",
    "She studies at Leiden University now.",
    "Chapter two is called Early Morning Light.",
    "Yesterday Paris was quiet.",
    "The HTTP API returns JSON.",
    "We flew to Buenos Aires on Monday.",
    "Please Read This Before You Start.",
    "Dear Customer, your parcel is late.",
]
COMMON_WORDS_TEXT = (
    "yesterday, in the early morning light, the baker rose with grace to mark the brown bill of a customer, so please "
    "read this chapter before you start"
)


def extract_person_names(text, ordinary_words=()):
    detected = [
        mention
        for *_, mentions in find_mentions(pa.array([text]), ordinary_words)
        for mention in mentions
    ]
    return [
        text[mention.start : mention.end]
        for mention in detected
        if mention.kind == "person"
    ]


@pytest.mark.parametrize(
    "name",
    [
        *[
            "Kevin Johnson",
            "Margaret Wilson",
            "Wei Zhang",
            "JOHN SMITH",
            "Smith, John",
            "Anna von Berg",
        ],
        *["J. K. Okafor", "Maria Garcia Lopez", "John Fitzgerald Miller"],
        *["Борис Ильич Орлов", "王小明", "محمد بن راشد الخطيب"],
    ],
)
def test_detects_full_name_as_single_span(name):
    assert (
        extract_person_names(name)
        == extract_person_names(
            f"a letter for {name} came", {"a", "letter", "smith", "miller"}
        )
        == [name]
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Yesterday Wei Zhang left. Later, Zhang's dog followed Wei.",
            ["Wei Zhang", "Zhang", "Wei"],
        ),
        ("Ask Mr. Brown. Brown bread is what Brown bakes.", ["Brown", "Brown"]),
        ("Dear Okafor, and Dear Customer, and only Nakamura.", ["Okafor"]),
        ("Rose Brown <rose.brown@example.org>", ["Rose Brown"]),
        (
            "Wei Zhang won. W. Zhang lost. ZHANG, W. drew.",
            ["Wei Zhang", "W. Zhang", "ZHANG, W"],
        ),
        ("Name: Okafor, Chidi", ["Okafor, Chidi"]),
        (
            "at John F. Okafor Airport in San Marino under the Apache License",
            ["John F. Okafor"],
        ),
        ("请联系张伟先生。张伟的电话在王先生那里。", ["张伟", "张伟", "王"]),
        ("قالت السيدة هالة الخطيب في المؤتمر", ["هالة الخطيب"]),
    ],
)
def test_context_disambiguates_names(text, expected):
    assert (
        extract_person_names(
            text, {"yesterday", "later", "ask", "brown", "customer", "rose", "name"}
        )
        == expected
    )


def test_ordinary_words_are_derived_from_corpus(spark, odd_docs):
    texts = [
        "Deep Water and Kevin Baker",
        "deep, wet water.",
        "the baker met " + "Kevin Baker and " * 5,
        "kevin@x.org",
    ]
    docs_df = odd_docs.union(make_docs_df(spark, enumerate(texts)))
    assert {row.key for row in find_ordinary_words(docs_df).collect()} == {
        "deep",
        "water",
    }


def test_detects_unlisted_names_injected_into_corpus(
    spark, medium_dir, record_property
):
    rng, texts, expected = random.Random(0), [], set()
    assert (
        not {name.lower() for name in GIVEN_NAMES + FAMILY_NAMES} & NAME_GROUPS.keys()
    )
    for row, (text,) in enumerate(read_rows(medium_dir, "documents", "text")):
        given = rng.choice(GIVEN_NAMES)
        middle = rng.choice(GIVEN_NAMES + FAMILY_NAMES)
        family = rng.choice(FAMILY_NAMES)
        name = rng.choice(NAME_FORMATS).format(
            g=given, m=middle, f=family, G=given.upper(), F=family.upper()
        )
        prefix = f"{text or ''}\n{COMMON_WORDS_TEXT}. {rng.choice(HARD_NEGATIVES)} "
        template = rng.choice(SENTENCE_TEMPLATES)
        start = len(prefix) + template.index("{")
        texts.append(prefix + template.format(name))
        expected.add(
            (row, start, start + len(name))
            if name[:4] != "Dr. "
            else (row, start + 4, start + len(name))
        )

    ordinary_words = {
        row.key
        for row in find_ordinary_words(make_docs_df(spark, enumerate(texts))).collect()
    }
    mentions = [
        (row, mention)
        for row, _, mentions in find_mentions(pa.array(texts), ordinary_words)
        for mention in mentions
    ]
    detected = {
        (row, mention.start, mention.end)
        for row, mention in mentions
        if mention.kind == "person"
    }
    recall = len(detected & expected) / len(expected)
    precision = len(detected & expected) / len(detected)
    record_property("recall and precision", (recall, precision))
    assert recall >= 0.9 and precision >= 0.85


def test_name_prefilter_has_no_false_negatives():
    names = [
        fmt.format(g="Wei", m="Ngozi", f="Eze", G="YUKI", F="ROSSI")
        for fmt in NAME_FORMATS
    ] + ["Eze", "Ursula"]
    templates = [
        *SENTENCE_TEMPLATES,
        "{}",
        "Dear {}",
        "{}, 41, left",
        "{} <a@example.org>",
        "Frau von {}",
        "by {}, W. K.",
    ]
    texts = [template.format(name) for template in templates for name in names]
    candidate_rows = {row for row, _ in iter_name_searches(pa.array(texts))}
    assert {
        text
        for row, text in enumerate(texts)
        if row not in candidate_rows and any(NameSearch(text).people(()))
    } == set()
