"""Heuristic text quality labellers, and a label model that estimates their accuracies from their agreement."""

import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

_CHAR_CLASSES = {
    "a": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    "A": string.ascii_uppercase,
    "0": string.digits,
    " ": " \t\r\v\f",
    "\n": "\n",
    ".": ".",
    "!": "!?",
    ",": ",;:'\"()-",
}
_CHAR_CLASS_BY_BYTE = bytes(
    ord(next((name for name in _CHAR_CLASSES if chr(byte) in _CHAR_CLASSES[name]), "#"))
    for byte in range(256)
)


def get_text_shape(text: bytes) -> bytes:
    """Map each byte to its character class. Non-ASCII bytes count as lowercase, and unlisted bytes as symbols (`#`)."""
    return text.translate(_CHAR_CLASS_BY_BYTE)


class TextStats:
    """Labeller features for a UTF-8 text with at least one word. Rates are per word, or per visible byte for `*_share`."""

    def __init__(self, text: bytes) -> None:
        words, shape = text.split(), get_text_shape(text)
        lower, upper, digits, periods, exclamations, commas, symbols = map(
            shape.count, b"aA0.!,#"
        )
        visible_bytes = (
            lower + upper + digits + periods + exclamations + commas + symbols
        )
        self.words = len(words)
        self.symbols = symbols / self.words
        self.exclamations = exclamations / self.words
        self.sentence_ends = (periods + exclamations) / self.words
        self.letterless = 1 - len(shape.translate(None, b"0.!,#").split()) / self.words
        self.doubled = sum(map(bytes.__eq__, words, words[1:])) / self.words
        self.repeated_phrases = 1 - (
            len(set(zip(words, words[1:], words[2:]))) + 2
        ) / max(2, self.words)
        self.letter_share = (lower + upper) / visible_bytes
        self.lower_case_share = lower / visible_bytes
        self.capital_share = upper / visible_bytes
        self.digit_share = digits / visible_bytes
        self.compression = len(text) / len(zlib.compress(text, 1))


@dataclass(frozen=True)
class Labeller:
    """A labelling function that emits `vote` when `applies` is true and abstains otherwise."""

    name: str
    vote: int
    applies: Callable[[TextStats], bool]


LABELLERS = (
    Labeller("symbols", BAD, lambda text: text.symbols >= 0.25),
    Labeller(
        "few_letters", BAD, lambda text: text.words >= 5 and text.letter_share <= 0.75
    ),
    Labeller("letterless_words", BAD, lambda text: text.letterless >= 0.3),
    Labeller("digits", BAD, lambda text: text.digit_share >= 0.4),
    Labeller(
        "capitals", BAD, lambda text: text.words >= 3 and text.capital_share >= 0.4
    ),
    Labeller(
        "exclamations", BAD, lambda text: text.words >= 3 and text.exclamations >= 0.5
    ),
    Labeller(
        "doubled_words", BAD, lambda text: text.words >= 5 and text.doubled >= 0.25
    ),
    Labeller("repeated_phrases", BAD, lambda text: text.repeated_phrases >= 0.6),
    Labeller("compressible", BAD, lambda text: text.compression >= 6),
    Labeller(
        "no_sentences",
        BAD,
        lambda text: text.words >= 100 and text.sentence_ends <= 0.005,
    ),
    Labeller(
        "sentences",
        GOOD,
        lambda text: 0.02 <= text.sentence_ends <= 0.5
        and text.doubled + text.symbols <= 0.1,
    ),
    Labeller(
        "varied",
        GOOD,
        lambda text: text.repeated_phrases <= 0.3
        and text.symbols + text.exclamations <= 0.1,
    ),
    Labeller(
        "plain",
        GOOD,
        lambda text: text.lower_case_share >= 0.88
        and text.doubled + text.symbols <= 0.2,
    ),
)


def apply_labellers(text: bytes, labellers: Sequence[Labeller]) -> list[int]:
    stats = TextStats(text)
    return [
        labeller.vote if labeller.applies(stats) else ABSTAIN for labeller in labellers
    ]


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labeller when it doesn't abstain."""

    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes. Abstentions have no effect."""
        return np.exp(
            -np.logaddexp(0, -votes @ np.log(self.accuracies / (1 - self.accuracies)))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> LabelModel:
    """Fit by expectation-maximisation (Dawid and Skene, 1979) on the distinct vote patterns and their counts.

    Each accuracy is initialised and smoothed with a prior of 8 correct votes out of 10. The class prior is
    fixed at 50/50. If it were learned too, labellers that only ever agree on bad texts could be explained
    as all being wrong about a corpus that is all good.
    """
    prior_accuracy, prior_weight = 0.8, 10
    model = LabelModel(np.full(votes.shape[1], prior_accuracy))
    total_votes = counts @ (votes != ABSTAIN) + prior_weight
    for _ in range(max_iterations):
        good_counts = counts * model.posterior(votes)
        correct_votes = (
            good_counts @ (votes == GOOD)
            + (counts - good_counts) @ (votes == BAD)
            + prior_accuracy * prior_weight
        )
        previous_model = model
        model = LabelModel(correct_votes / total_votes)
        if np.allclose(model.accuracies, previous_model.accuracies, rtol=0, atol=1e-9):
            break
    return model
