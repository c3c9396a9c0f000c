"""A conditional random field (CRF) that tags text spans using word shape features.

A word shape preserves punctuation and maps uppercase letters to A, other letters to a and digits
to 0. A token's label depends on the surrounding shapes and on the previous label. Words that are
frequent in the training data, such as "Mr" or "the", are also used as *cues*. Cue features
supplement the shape features rather than replace them, so the model generalizes to unseen wording.

Each line is one sequence. Texts have few distinct shapes, so features are computed once for each.
Python loops once per token of a batch's longest line, regardless of the number of lines.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.crf import Chains, forward_backward, minimize, viterbi
from ledgerloom.llm.ngrams import split_words

Span = tuple[str, int, int]

# Context window: offsets of the tokens whose features contribute to a token's label.
_CONTEXT_OFFSETS = (-2, -1, 0, 1)

# Leading and trailing punctuation belongs to the sentence, so it is stripped from spans.
_EDGE_PUNCTUATION = "\"'.,;:!?<>[]"

_MIN_CUE_COUNT = 8
_LONGEST_RUN = 5
_FEATURES_PER_WORD = 10
_WEIGHT_DECAY = 0.1

# A small training set has few phrasings, so context features are regularized more strongly.
_NEIGHBOUR_DECAY = 0.5

# Added to the score of the outside label, because spans are far rarer in a real corpus than in a
# curated training set.
_PRECISION_BIAS = 1.0


def _build_character_shapes() -> np.ndarray:
    def get_shape(character: str) -> str:
        if character.isalpha():
            return "A" if character.isupper() else "a"
        return (
            "0" if character.isdecimal() else character if character.isascii() else "~"
        )

    return np.frombuffer(
        "".join(get_shape(chr(code)) for code in range(2**16)).encode(), np.uint8
    )


_CHARACTER_SHAPES = _build_character_shapes()


class _TokenizedTexts:
    """Tokenized texts, with each token's offsets and ``form`` (shape, cue and capitalized run).

    ``features`` holds the features of each form. Its last entry is padding for context positions
    outside the line.
    """

    def __init__(self, texts: Sequence[str], cues: Sequence[str]):
        self.text = "\n".join(texts)
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        code_points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        char_shapes = _CHARACTER_SHAPES.take(code_points, mode="clip")
        in_token = (char_shapes != 32) & ((char_shapes < 9) | (char_shapes > 13))
        boundaries = np.flatnonzero(np.diff(in_token, prepend=False, append=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.line = np.flatnonzero(char_shapes == 10).searchsorted(self.starts)
        self.chains = Chains.of(np.diff(self.line, prepend=-1) > 0)

        shapes = split_words(pa.array([char_shapes.tobytes()], pa.large_string()))[
            0
        ].dictionary_encode()
        self.spellings = _normalize_words(self.text, shapes)
        cue_ids = pc.index_in(
            self.spellings, pa.array(cues, pa.large_string())
        ).fill_null(len(cues))
        shape_names = shapes.dictionary.to_pylist()
        cue_names = [*cues, ""]
        runs = _encode_capitalized_runs(
            shape_names, shapes.indices.to_numpy(), self.line
        )
        dims = len(shape_names) or 1, len(cue_names), (_LONGEST_RUN + 1) ** 2
        form_keys = np.ravel_multi_index(
            (shapes.indices.to_numpy(), cue_ids.to_numpy(), runs), dims
        )
        forms = pa.array(form_keys).dictionary_encode()
        self.form = forms.indices.to_numpy()
        self.features = [
            _extract_features(shape_names[shape_id], cue_names[cue_id], run)
            for shape_id, cue_id, run in zip(
                *np.unravel_index(forms.dictionary.to_numpy(), dims)
            )
        ] + [_extract_features("\n", "", 0)]

    def neighbours(self) -> Iterator[np.ndarray]:
        """Return the form ids at each context offset from every token, in chain column order."""
        padding = max(map(abs, _CONTEXT_OFFSETS))
        line_number = np.cumsum(np.diff(self.line, prepend=-1) > 0)
        positions = np.arange(len(self.form)) + padding * line_number
        padded = np.full(
            positions.max(initial=0) + padding + 1, len(self.features) - 1, np.int32
        )
        padded[positions] = self.form
        columns = positions[self.chains.token]
        return (padded[columns + offset] for offset in _CONTEXT_OFFSETS)

    def covered(self, text_idx: int, start: int, end: int) -> range:
        """Return the indices of the tokens that overlap a span in the given text."""
        offset = self.text_starts[text_idx]
        first = self.ends.searchsorted(offset + start, "right")
        return range(first, self.starts.searchsorted(offset + end))


def _normalize_words(text: str, shapes: pa.DictionaryArray) -> pa.Array:
    """Return lowercased tokens for cue matching, truncating ones like "pin=1234" to "pin="."""
    tokens = split_words(pc.ascii_lower(pa.array([text], pa.large_string())))[0]
    is_assignment = pc.match_substring(shapes.dictionary, "=").take(shapes.indices)
    keys = pc.replace_substring_regex(tokens.filter(is_assignment), "=.*", "=")
    return pc.replace_with_mask(tokens, is_assignment, keys) if len(keys) else tokens


def _encode_capitalized_runs(
    shapes: list[str], shape_ids: np.ndarray, lines: np.ndarray
) -> np.ndarray:
    """Encode each token's position in its run of capitalized words, along with the run length.

    The first word of a sentence is always capitalized, so it is excluded and encoded as 0.
    """
    runs = np.zeros(len(shape_ids), np.intp)
    is_capitalized = np.array([shape.startswith("Aa") for shape in shapes], bool)
    last_chars = np.array([shape[-1] for shape in shapes], "U1")
    indices = np.flatnonzero(is_capitalized[shape_ids[1:]]) + 1
    prev_chars = last_chars[shape_ids[indices - 1]]
    mid_sentence = (lines[indices] == lines[indices - 1]) & ~np.isin(
        prev_chars, list(".!?")
    )
    indices = indices[mid_sentence]
    prev_chars = prev_chars[mid_sentence]
    starts = np.flatnonzero((np.diff(indices, prepend=-2) > 1) | (prev_chars != "a"))
    lengths = np.diff(starts, append=len(indices))
    offsets = np.minimum(np.arange(len(indices)) - starts.repeat(lengths), _LONGEST_RUN)
    runs[indices] = (
        np.minimum(lengths, _LONGEST_RUN).repeat(lengths) * (_LONGEST_RUN + 1) + offsets
    )
    return runs


def _extract_features(shape: str, cue: str, run: int) -> tuple[str, ...]:
    stripped = shape.strip(_EDGE_PUNCTUATION)
    short_shape = "".join(character for character, _ in groupby(stripped))
    distinct_chars = "".join(sorted(set(stripped)))
    return (
        f"shape {re.sub('aa+', 'aa', stripped)[:24]}",
        f"brief {short_shape[:10]}",
        f"edges {shape[0]}{shape[-1]}",
        f"length {distinct_chars[:6]} {min(len(stripped) // 4, 8)}",
        f"changes {min(len(short_shape) // 2, 6)}",
        f"digits {min(stripped.count('0'), 20)}",
        *[f"cue {cue}", f"run {run}"] * 2,
    )


class ShapeTagger(NamedTuple):
    """A trained CRF with BIO labels: 0 is outside, 2k + 1 begins kind k and 2k + 2 continues it.

    ``weights`` is indexed by context offset, label and feature. Unknown features map to index 0.
    """

    kinds: list[str]
    cues: list[str]
    feature_numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]
    ) -> "ShapeTagger":
        """Train by maximizing the likelihood of each text's (kind, start, end) ``spans``."""
        base_tokens = _TokenizedTexts(texts, [])
        token_spans = [
            (kind, token_range)
            for text_idx, text_spans in enumerate(spans)
            for kind, start, end in text_spans
            if (token_range := base_tokens.covered(text_idx, start, end))
        ]
        kinds = sorted({kind for kind, _ in token_spans})
        labels = np.zeros(len(base_tokens.form), np.intp)
        for kind, token_range in token_spans:
            labels[token_range] = 2 * kinds.index(kind) + 2
            labels[token_range[0]] -= 1
        counts = Counter(base_tokens.spellings.to_pylist())
        cues = sorted(word for word, count in counts.items() if count >= _MIN_CUE_COUNT)
        tokens = _TokenizedTexts(texts, cues)
        names = sorted(
            {name for form_features in tokens.features for name in form_features}
        )
        feature_ids = {name: i for i, name in enumerate(names, 1)}
        num_labels = 2 * len(kinds) + 1
        weights = np.zeros((len(_CONTEXT_OFFSETS), num_labels, len(names) + 1))
        transitions = np.zeros((num_labels, num_labels))
        tagger = cls(kinds, cues, feature_ids, weights, transitions)
        if kinds:
            tagger._learn(tokens, np.eye(num_labels)[:, labels[tokens.chains.token]])
        return tagger._replace(
            weights=np.float32(weights), transitions=np.float32(transitions)
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's Viterbi-decoded spans, as code point offsets with exclusive ends."""
        tokens = _TokenizedTexts(texts, self.cues)
        scores = self._scores(self._numbered(tokens), tokens.neighbours())
        scores[0] += _PRECISION_BIAS
        labels = np.empty(len(tokens.form), np.intp)
        labels[tokens.chains.token] = viterbi(scores, self.transitions, tokens.chains)
        kind_ids = (labels - 1) // 2
        same_run = (np.diff(kind_ids, prepend=-1) == 0) & (
            np.diff(tokens.line, prepend=-1) == 0
        )
        is_continuation = (labels > 0) & (labels % 2 == 0) & same_run
        first_idx = np.flatnonzero((labels > 0) & ~is_continuation)
        last_idx = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        spans = [[] for _ in texts]
        for first, start, end in zip(
            first_idx, tokens.starts[first_idx], tokens.ends[last_idx]
        ):
            text_idx = tokens.text_starts.searchsorted(start, "right") - 1
            span_text = tokens.text[start:end]
            start = int(
                end
                - len(span_text.lstrip(_EDGE_PUNCTUATION))
                - tokens.text_starts[text_idx]
            )
            if length := len(span_text.strip(_EDGE_PUNCTUATION)):
                spans[text_idx].append(
                    (self.kinds[kind_ids[first]], start, start + length)
                )
        return spans

    def _numbered(self, tokens: _TokenizedTexts) -> np.ndarray:
        return np.array(
            [[self.feature_numbers.get(f, 0) for f in form] for form in tokens.features]
        )

    def _scores(self, features: np.ndarray, context) -> np.ndarray:
        form_scores = self.weights[:, :, features].sum(axis=3)
        return sum(
            scores.take(forms, axis=1) for scores, forms in zip(form_scores, context)
        )

    def _learn(self, tokens: _TokenizedTexts, targets: np.ndarray) -> None:
        features = self._numbered(tokens)
        context = list(tokens.neighbours())
        observed = sum(
            targets[:, prev] @ targets[:, curr].T
            for prev, curr in tokens.chains.links()
        )

        offset_decay = [
            _NEIGHBOUR_DECAY if offset else _WEIGHT_DECAY for offset in _CONTEXT_OFFSETS
        ]
        decay = np.r_[
            np.repeat(offset_decay, self.weights[0].size),
            [_WEIGHT_DECAY] * len(targets) ** 2,
        ]

        def set_params(params: np.ndarray) -> None:
            self.weights.flat, self.transitions.flat = np.split(
                params, [self.weights.size]
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            set_params(params)
            scores = self._scores(features, context)
            log_z, marginals, expected = forward_backward(
                scores, self.transitions, tokens.chains
            )
            weight_grad = np.zeros_like(self.weights)
            errors = marginals - targets
            for offset, label in np.ndindex(weight_grad.shape[:2]):
                form_grad = np.bincount(context[offset], errors[label], len(features))
                feature_grad = form_grad.repeat(_FEATURES_PER_WORD)
                np.add.at(weight_grad[offset, label], features.ravel(), feature_grad)
            loss = (
                log_z - (scores * targets).sum() - (self.transitions * observed).sum()
            )
            gradient = np.append(weight_grad, expected - observed) + decay * params
            return loss + decay * params @ params / 2, gradient

        set_params(minimize(objective, np.append(self.weights, self.transitions)))
