"""Rules and the learned tagger. Every name, address and number here is made up for the tests."""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import plans
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.crf import Chains, forward_backward, viterbi
from ledgerloom.llm.personal_data import (
    evaluate_tagger,
    find_personal_data,
    rule_spans,
    summarize_findings,
    train_tagger,
)
from ledgerloom.llm.shape_tagger import ShapeTagger
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(numbers):
    return (
        sum(digits("".join(str(n << i % 2) for i, n in enumerate(numbers[::-1])))) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(digits(text)) <= 19 and is_luhn_valid(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}
FRAGMENTS = [
    *"@.+- (é٣a",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0",
    "4111",
    "4111111111111111",
    "+1555",
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_regexes(text):
    assert rule_spans(text) == reference_spans(text)


def test_rules_stay_fast_on_long_character_runs():
    assert rule_spans("a" * 10**6 + " @ " + "1" * 10**5 + " 1.2.3." + "9" * 10**4) == []


def test_batched_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(3)
    lengths = [2, 5, 1, 4, 5]
    scores = rng.normal(size=(3, sum(lengths)))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(np.cumsum([0, *lengths])):
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_scores = scores[paths, range(start, end)].sum(1)
        path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        best_tags += paths[path_scores.argmax()].tolist()
        for path, prob in zip(paths, np.exp(path_scores) / np.exp(path_scores).sum()):
            marginals[path, range(start, end)] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)

    chains = Chains.of(np.isin(range(sum(lengths)), np.cumsum([0, *lengths])))
    batched_scores = scores[:, chains.token]
    assert (
        viterbi(batched_scores, transitions, chains)
        == np.array(best_tags)[chains.token]
    ).all()
    _, actual_marginals, actual_counts = forward_backward(
        batched_scores, transitions, chains
    )
    assert np.allclose(actual_marginals, marginals[:, chains.token]) and np.allclose(
        actual_counts, transition_counts
    )


def generate_examples(seed, count):
    rng = Random(seed)

    def random_word():
        return "".join(rng.choices("aeioulmnrsté", k=rng.randint(2, 8)))

    for _ in range(count):
        name = f"{random_word()} {random_word()}".title()
        number = rng.randrange(100, 999)
        kind, cue, value = rng.choice(
            [
                ("name", "Dr. ", name),
                ("address", "", f"{number} {random_word().title()} Street"),
                ("extension", "", f"{number}-{number}7"),
                (None, "", name),
                (None, "", str(number)),
            ]
        )
        prefix = (
            " ".join(random_word() for _ in range(rng.randrange(5))).capitalize()
            + f" {cue}"
        )
        spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        yield f"{prefix}{value}{rng.choice(['', ',', '.'])} {random_word()}", spans


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [(None, None), ("", []), ("a b", [None, (None, 0, 1), ("name", 7, 9)])]
    return train_tagger(
        table(spark, LABELLED_SCHEMA, [*generate_examples(1, 400), *edge_cases])
    )


def test_tagger_generalizes_to_unseen_examples(tagger):
    texts, spans = zip(*generate_examples(2, 500))
    assert (
        np.mean(
            [actual == expected for actual, expected in zip(tagger.tag(texts), spans)]
        )
        >= 0.98
    )


# Maps each PII kind to (value formats, sentence templates). In a format, # is a digit, @ a
# capitalised word and % a password character. Kind None holds hard negatives that resemble PII.
PASSAGE_TEMPLATES = {
    "name": (
        ("@ @", "@ @", "@ @-@"),
        """Please ask {} first. | My name is {} and I am new. | It was signed by {}.
        | Ring {} today. | We met {}, who agreed. | Contact {} about it. | Dr. {} will come.
        | Thanks to {} for this. | The parcel for {} is late. | Tell {} to wait.
        | Our guest is {}. | Yesterday {} resigned.""",
    ),
    "address": (
        ("## @ Street", "### @ Road", "# @ St", "## @ @ Avenue"),
        """Send it to {} by post. | I live at {}. | They moved from {}, long ago.
        | Visit {} at noon. | The shop near {} closed. | Our office is {}.
        | Deliveries: {} only. | We rented {} in May. | A van stood outside {} all day.""",
    ),
    "local_phone": (
        ("###-###-####", "(###) ###-####"),
        """Call {} now. | My number is {}. | Dial {}, then wait. | Phone: {} | Text {} for help.
        | You can reach us on {}.""",
    ),
    "secret": (
        ("password=%%%%%%%%", "pwd=%%%%%%%%%%%%"),
        """Log in with {} once. | Set {} there. | The file says {} twice. | export {}
        | Use {} today. | It was {} before.""",
    ),
    None: (
        (
            "the @ @",
            "the @ @ Act",
            "####",
            "#.#.#",
            "####-##-##",
            "page=##",
            "## boxes",
            "@",
        ),
        """We read {} again. | See {} for more. | It is in {}. | Nobody liked {}, sadly.
        | Try {} now. | They voted on {} today. | Ask about {}. | It came from {} at last.
        | Compare {} with it.""",
    ),
}


def generate_templated_passages(held_out, count):
    """Yield labelled passages from every third template per kind if held out, else from the rest."""
    rng = Random(held_out)

    def fill_placeholder(match):
        word = "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))).title()
        return rng.choice({"@": [word], "#": "0123456789", "%": "aBc7Xy2$"}[match[0]])

    for kind in rng.choices(list(PASSAGE_TEMPLATES), k=count):
        formats, templates = PASSAGE_TEMPLATES[kind]
        candidates = [
            t for n, t in enumerate(templates.split("|")) if (n % 3 == 2) == held_out
        ]
        prefix, suffix = rng.choice(candidates).strip().split("{}")
        value = re.sub("[#@%]", fill_placeholder, rng.choice(formats))
        yield prefix + value + suffix, [
            (kind, len(prefix), len(prefix + value))
        ] * bool(kind)


def test_precision_and_recall_on_held_out_templates(spark):
    tagger = train_tagger(
        table(spark, LABELLED_SCHEMA, generate_templated_passages(False, 900))
    )
    scores = evaluate_tagger(
        table(spark, LABELLED_SCHEMA, generate_templated_passages(True, 600)), tagger
    ).collect()
    assert {row.kind for row in scores} == PASSAGE_TEMPLATES.keys() - {None}
    assert [row for row in scores if min(row.precision, row.recall) < 0.9] == []


def test_evaluation_counts_only_exact_span_matches(spark, tagger):
    text = "ask Dr. Ann Lee now"
    rows = [
        (text, [("name", 8, 15)] * 2),
        (text, [("name", 8, 11), ("pet", 0, 3), None]),
        (),
    ]
    scores = evaluate_tagger(table(spark, LABELLED_SCHEMA, rows), tagger)
    assert_rows(scores, [("name", 2, 2, 1, 0.5, 0.5), ("pet", 1, 0, 0, None, 0.0)])


def test_sample_corpus_findings_include_all_reference_spans(spark, small_dir):
    labelled = table(spark, LABELLED_SCHEMA, generate_templated_passages(False, 300))
    findings = plans.plan_personal_data_detection(spark, small_dir, labelled)
    rows = findings.join(read_table(spark, small_dir, "documents"), "doc_id").collect()
    for row in rows:
        base_spans = [":".join(map(str, span)) for span in reference_spans(row.text)]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in base_spans) for kind in REFERENCE_RULES
        )
        assert (
            row.spans.startswith(",".join(base_spans))
            and row.n_spans == row.spans.count(":") // 2
        )
    assert len(rows) == 1000 and any(row.n_spans > sum(row[1:5]) for row in rows)


def test_detects_span_at_any_offset_in_long_line(tagger):
    texts = ["word " * offset + "Dr. Ann Lee word" for offset in range(1020, 1026)]
    assert tagger.tag(texts) == [
        [("name", len(text) - 12, len(text) - 5)] for text in texts
    ]


def test_transition_dependent_span_is_not_split_in_long_line():
    # The cue starts a name span and a lowercase word ends it; only transition scores extend it.
    weights = np.zeros((4, 3, 3), np.float32)
    weights[1, 1, 1], weights[2, 0, 2] = 1, 5
    transitions = np.float32([[0, 0, -10], [0, 0, 1.25], [0, 0, 1.25]])
    manual_tagger = ShapeTagger(
        ["name"], ["dr."], {"cue dr.": 1, "brief a": 2}, weights, transitions
    )
    texts = [
        "word " * offset + "Dr. Ann Mae Lee word"
        for offset in (0, *range(1020, 1026), 2046)
    ]
    assert manual_tagger.tag(texts) == [
        [("name", len(text) - 16, len(text) - 5)] for text in texts
    ]


def test_viterbi_keeps_numerical_precision_on_long_sequence():
    scores = np.float32([[100], [100.001]]).repeat(3000, axis=1)
    assert viterbi(
        scores, np.zeros((2, 2), np.float32), Chains.of(np.arange(3000) == 0)
    ).all()


def test_adds_tagger_spans_and_preserves_rule_spans(spark, tagger):
    text = "📄 ask Dr. Émile Zoé, on +1 (555) 010-4477 or\n555-0199 via 10.0.0.1@mail.example"
    docs = documents(spark, [(1, text)])
    findings = find_personal_data(docs, tagger, redact=True)
    assert (
        findings.first().text
        == "📄 ask Dr. [NAME], on [PHONE] or\n[EXTENSION] via [EMAIL]"
    )
    base_spans = "email:58:79,ip:58:66,phone:24:41"
    digest = sha256(base_spans.encode()).hexdigest()
    spans = f"{base_spans},extension:45:53,name:10:19"
    assert_rows(summarize_findings(findings), [(1, 1, 1, 0, 1, digest, spans, 5)])


def test_handles_edge_case_rows(spark, tagger):
    long_text = "word " * 60_000 + "a@b.example"
    rows = [
        (row[0], row[1] and re.sub("[0-9]", "o", row[1].lower()))
        for row in make_edge_case_documents(9)
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (9, long_text)]))
    actual = summarize_findings(find_personal_data(docs, tagger)).select(
        "doc_id", "spans"
    )
    assert_rows(
        actual,
        [*((doc_id, "") for doc_id, _ in rows), (9, f"email:300000:{len(long_text)}")],
    )


def test_handles_empty_input(spark, tagger):
    assert find_personal_data(documents(spark, []), tagger).count() == 0
    assert train_tagger(table(spark, LABELLED_SCHEMA, [])).tag(["Dr. Ann Lee", ""]) == [
        [],
        [],
    ]
