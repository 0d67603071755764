"""Tests for PII detection: patterns against ``re``, CRF inference against enumeration, and the tagger on unseen text.

All names, numbers, addresses and secrets here are synthetic test data.
"""

import dataclasses
import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.crf import TokenGraph, SkipChainCrf
from tallyhouse.llm.pii import detect_pii, fit_tagger, fit_tagger_to_corpus, redact_pii
from tallyhouse.llm.pii_examples import make_example
from tallyhouse.llm.pii_patterns import KINDS, Span, find_validated_spans
from tallyhouse.llm.queries import personal_data_spans
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_docs_df,
    generate_text,
    with_edge_case_rows,
    write_corpus,
)

CARD_NUMBER = "4111 1111-1111 1111"


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        doubled = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            14 <= len(doubled) <= 19
            and sum(value - 9 * (value > 9) for value in doubled) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger_to_corpus(
        make_docs_df(
            spark, [(doc_id, generate_text(doc_id, 400)) for doc_id in range(100)]
        )
    )


@pytest.fixture
def tag(spark, tagger):
    def detect_spans(texts, model=tagger):
        spans_by_id = dict(
            collect_rows(
                detect_pii(make_docs_df(spark, list(enumerate(texts))), model).drop(
                    "text"
                )
            )
        )
        return [
            [(span["kind"], span["start"], span["end"]) for span in spans_by_id[doc_id]]
            for doc_id in range(len(texts))
        ]

    return detect_spans


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+-( 07", "255", "256", "1.2.", "b@c.d", "55512", CARD_NUMBER]
        ),
        max_size=25,
    )
)
def test_patterns_match_reference_regexes(parts):
    text = "".join(parts)
    assert sorted(
        span[:3] for span in find_validated_spans(text.encode())
    ) == reference_spans(text)


def test_long_runs_take_linear_time():
    assert not list(
        find_validated_spans(b"a" * 2_000_000 + b" @ .1 " + b"9" * 500_000 + b".1.1.1")
    )


def test_query_reports_validated_spans_by_code_point(spark, tmp_path):
    texts = [
        f"😀é a.b@c.example {CARD_NUMBER}, 4111111111111112",
        "+1.2.3.4 567890 10.0.0.256 1.2.3.4@5.6",
        "a@b.c_d@e.f",
    ]
    docs = with_edge_case_rows(
        [*texts, f"{generate_text(0, 200_000)} +49 (30) 123-4567"]
    )
    actual = collect_rows(personal_data_spans(spark, write_corpus(tmp_path, docs)))
    spans_by_digest, expected = {}, []
    for doc_id, text in docs:
        spans = reference_spans(text)
        formatted_spans = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        spans_by_digest[digest] = formatted_spans
        expected.append(
            (
                doc_id,
                *([span[1] for span in spans].count(kind) for kind in range(4)),
                digest,
            )
        )
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert all(
        [span for span in spans.split(",") if span in spans_by_digest[sha]]
        == spans_by_digest[sha]
        for *_, sha, spans in actual
    )


@pytest.mark.parametrize(
    ("skips", "tolerance"), [(([2], [3]), 1e-5), (([0, 1], [3, 4]), 0.02)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph(skips, tolerance):
    rng = np.random.default_rng(0)
    edges = [tuple(map(np.array, pair)) for pair in (([0, 1, 3], [1, 2, 4]), skips)]
    model = SkipChainCrf(
        pd.Index(np.arange(5)), rng.normal(size=(3, 6)), rng.normal(0, 0.7, (2, 3, 3))
    )
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        edge_score = sum(
            weights[labels[a], labels[b]].sum()
            for weights, (a, b) in zip(model.edge_weights, edges)
        )
        exact[labels, range(5)] += np.exp(
            model.node_weights[labels, range(5)].sum() + edge_score
        )
    assert model.marginals(TokenGraph(np.arange(5)[None], edges)) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_labels_propagate_to_distant_similar_mentions_only_within_document(tag):
    body = f"{generate_text(500, 300)} and OKAFOR went from Lisbon and then Okafor left 555-3436 here"
    cued, uncued = tag(
        [text := f"Dear Mr. Okafor, call +1 (974) 555-3436 today. {body}", body]
    )
    expected = [
        ("name", "Okafor"),
        ("phone", "+1 (974) 555-3436"),
        ("name", "OKAFOR"),
        ("name", "Okafor"),
    ]
    assert [(kind, text[start:end]) for kind, start, end in cued] == [
        *expected,
        ("phone", "555-3436"),
    ]
    assert uncued == []


@pytest.mark.parametrize("cued", [0, 499])
def test_evidence_propagates_across_long_chain(cued):
    nodes = np.arange(500)
    model = SkipChainCrf(
        pd.Index([cued]), np.array([[0.0, 0], [9, 0]]), np.array([[[0.0, -9], [-9, 0]]])
    )
    exact = (1 + np.tanh(4.5) ** (1 + abs(nodes - cued))) / 2
    assert model.marginals(TokenGraph(nodes[None], [(nodes[:-1], nodes[1:])]))[
        1
    ] == pytest.approx(exact, abs=1e-3)


def test_marginals_on_conflicting_cycles_are_independent_of_batch():
    rng = np.random.default_rng(0)
    model = SkipChainCrf(
        pd.Index(np.arange(24)), rng.normal(size=(3, 25)), rng.normal(0, 6, (2, 3, 3))
    )

    def get_first_doc_marginals(num_docs):
        nodes = np.arange(12 * num_docs)
        edges = [
            (nodes[nodes % 12 >= step] - step, nodes[nodes % 12 >= step])
            for step in (1, 2)
        ]
        return model.marginals(TokenGraph(nodes[None], edges))[:, :12]

    assert get_first_doc_marginals(1) == pytest.approx(
        get_first_doc_marginals(2), abs=1e-6
    )


@pytest.mark.parametrize(
    ("cue", "kind", "mention"),
    [
        ("Dear Mr. Okafor,", "name", "Okafor"),
        ("Dear Marisol Quintero,", "name", "Quintero"),
        ("call +1 (974) 555-3436", "phone", "555-3436"),
    ],
)
def test_single_cue_labels_hundreds_of_mentions(spark, tag, tagger, cue, kind, mention):
    body = " ".join(
        f"{generate_text(seed, 8).lower()} {mention} took 1 day," for seed in range(400)
    )
    texts = [f"{cue} {body}", f"{body} {cue}", body]
    *cued, uncued = tag(texts)
    for text, spans in zip(texts, cued):
        assert [(span_kind, end) for span_kind, _, end in spans] == [
            (kind, match.end()) for match in re.finditer(mention, text)
        ]
    assert uncued == []
    assert (
        mention
        not in redact_pii(make_docs_df(spark, [(1, texts[0])]), tagger).first().text
    )


def test_detects_cued_names_and_uppercase_repeats_in_any_script(tag):
    names = [
        "Łukasz",
        "Şahin",
        "Yılmaz",
        "Müller",
        "Ωνάσης",
        "Иванов",
        "ǅamonja",
        "Ⱨasan",
        "田中",
        "محمد",
        "ნინო",
    ]
    bodies = [
        f"{generate_text(500, 30)} and {name.upper()} went home" for name in names
    ]
    texts = [f"Dear Mr. {name}, hello. {body}" for name, body in zip(names, bodies)]
    actual = [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, tag(texts))
    ]
    assert actual == [[("name", name), ("name", name.upper())] for name in names]
    assert not any(
        tag([*bodies, "Dear friend, call me later", "Dear 😀, hello", "Dear ×, hello"])
    )


def test_learns_cued_lowercase_names_from_annotations(tag):
    names = [generate_text(seed, 1).lower().strip(".,") for seed in range(100)]
    examples = [
        (f"dear {name}, hello".encode(), [Span(5, KINDS.index("name"), 5 + len(name))])
        for name in names
    ]
    assert tag(["dear okafor, hello"], fit_tagger(examples)) == [[("name", 5, 11)]]


def test_skip_edges_improve_accuracy_on_unseen_examples(tag, tagger):
    rng = random.Random(1)
    examples = [
        make_example(generate_text(1000 + i, 60).encode(), rng) for i in range(400)
    ]
    examples = [(text.decode(), spans) for text, spans in examples if text.isascii()]
    expected = {
        (i, KINDS[span.kind], span.end)
        for i, (_, spans) in enumerate(examples)
        for span in spans
    }

    def compute_precision_recall(model):
        tagged = tag([text for text, _ in examples], model)
        predicted = {
            (i, kind, end) for i, spans in enumerate(tagged) for kind, _, end in spans
        }
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    linear_chain_tagger = dataclasses.replace(
        tagger, edge_weights=tagger.edge_weights * np.array([1, 0])[:, None, None]
    )
    assert min(compute_precision_recall(tagger)) > 0.8
    assert compute_precision_recall(linear_chain_tagger)[1] < 0.65


def test_no_false_positives_on_clean_documents(tag):
    assert not any(tag([generate_text(2000 + i, 500) for i in range(200)]))


def test_repeated_words_and_lines_are_not_tagged_as_names(tag):
    lines = ["Home", "Read More", "Next Page", "Weiter", "FREE SHIPPING ON ALL ORDERS"]
    texts = [
        f"{generate_text(3, 30)}. {sep.join([line] * 15)} {generate_text(4, 9)}"
        for line in lines
        for sep in (" ", ".\n", " | ")
    ]
    assert not any(tag(texts))


def test_accuracy_on_out_of_distribution_sentences(tag):
    annotated = [
        "Dear <Marisol Quintero>, thank you for your letter. We told the Berlin office that <Quintero> is welcome.",
        "The lease was signed by <Tobias Lindqvist> on Monday. In March, <Lindqvist> moved to Oslo.",
        "Please ask Dr. <Achebe> about the results. Nobody knows the Atlantic survey better than <Achebe> does.",
        "Hello, my name is <Priya> and I work in Toronto. You can call me at <416-555-0182> after lunch.",
        "Gestern kam Frau <Brandner> nach Hamburg. Danach fuhr <Brandner> mit dem Zug weiter.",
        "Nous avons vu Madame <Lefort> à Lyon, puis <Lefort> est partie.",
        "Hola, me llamo <Joaquín Ferrer> y vivo en Valencia.",
        "Log in with password: <hT4k9Qw2Lm8Zx7Vb31Rc> and check out commit 9fceb02d0ae598e95dc970b74767f193.",
        "The Danube flows through Vienna and Budapest. In 1998 the Danube froze near Vienna.",
        "Your order 402-555-0199 left the Leeds warehouse on Friday and weighs 12 kg.",
    ]
    texts = [re.sub("[<>]", "", text) for text in annotated]
    expected = Counter(
        value for text in annotated for value in re.findall("<(.*?)>", text)
    )
    predicted = Counter(
        text[start:end]
        for text, spans in zip(texts, tag(texts))
        for _, start, end in spans
    )
    assert (predicted & expected).total() >= 0.8 * max(
        predicted.total(), expected.total()
    ), (predicted - expected, expected - predicted)


def test_redaction_replaces_spans_and_preserves_nulls_and_other_columns(spark, tagger):
    expected_by_text = {
        'é a@b.example has token = "0b96a8c8d79c4a5085c919698889f59b" ok': 'é [EMAIL] has token = "[SECRET]" ok',
        "+1.2.3.4 567890!": "[PHONE]!",
        "": "",
        None: None,
    }
    redacted_df = redact_pii(
        make_docs_df(
            spark, [(None, text) for text in expected_by_text], "spans _redacted"
        ),
        tagger,
    )
    assert_rows_equal(
        redacted_df,
        [(None, text, "spans", "_redacted") for text in expected_by_text.values()],
    )


def test_untrained_tagger_redacts_only_pattern_matches_including_masked_ones(spark):
    redacted_df = redact_pii(
        make_docs_df(spark, [(1, f"Dear Ana, 10.0.0.1 {CARD_NUMBER}")]), fit_tagger([])
    )
    assert_rows_equal(redacted_df, [(1, "Dear Ana, [IP] [CARD]")])
