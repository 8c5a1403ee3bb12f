"""A weighted grammar for scoring abusive clauses.

A lexicon assigns each token a role. Five small finite-state transducers over those roles are
combined as

    (insult ∪ threat) ∘ negation ∘ reported speech ∘ target

Each accepting path tags one insult or threat and weights it by its context in the clause, so "you
are an idiot", "you are not an idiot" and "she called him an idiot" score very differently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from enum import IntEnum, auto
from functools import lru_cache

import ahocorasick
import regex

from mailtide.llm.transducers import Arc, Transducer


class TokenRole(IntEnum):
    """The role of a word or punctuation token in a clause."""

    OTHER = auto()
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    HARM = auto()
    TARGET = auto()
    NEGATION = auto()
    CONTRAST = auto()
    REPORT = auto()
    QUOTE = auto()
    CLAUSE_END = auto()
    LINE_END = auto()
    # Emitted by the grammar for the token that completes an insult or threat.
    MATCH = auto()


# Common English, German, French and Spanish words for each role, followed by punctuation.
ROLE_WORDS = {
    TokenRole.INSULT: "idiot idiots moron morons imbecile loser losers scum scumbag bastard jerk stupid"
    " pathetic worthless dummkopf trottel abschaum abruti connard crétin idiota imbécil estúpido",
    TokenRole.INTENSIFIER: "absolute complete total utter such totaler völliger espèce maldito",
    TokenRole.INTENT: "will i'll we'll gonna going should deserve deserves werde vais allons voy vamos",
    TokenRole.HARM: "kill killed hurt murder stab shoot strangle töten umbringen tuer frapper matar",
    TokenRole.TARGET: "you you're your yourself du dich dir tu toi vous eres usted",
    TokenRole.NEGATION: "not no never nobody isn't aren't wasn't don't won't wouldn't nicht kein keine"
    " niemals pas jamais nunca",
    TokenRole.CONTRAST: "but however aber sondern mais pero sino ,",
    TokenRole.REPORT: "said says wrote writes called claimed quoted reported sagte nannte dit écrit"
    " dijo escribió",
    TokenRole.QUOTE: '" “ ” „ « »',
    TokenRole.CLAUSE_END: ". ! ? ;",
}
WORD_TO_ROLE = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
WORD_TO_ROLE["\n"] = TokenRole.LINE_END

WORD_PATTERN = regex.compile(r"[\p{L}\p{M}]+(?:'\p{L}+)*")
TOKEN_PATTERN = regex.compile(rf'{WORD_PATTERN.pattern}|[\n.!?;,"“”„«»]')

# Weight multipliers for each construction, and the threat and negation window sizes in tokens.
INTENSIFIED = 1.5
THREATENING = 0.3
TARGETED = 2.5
NEGATED = 0.1
REPORTED = 0.2
TARGETED_THREAT_WEIGHT = 6.0
THREAT_REACH, NEGATION_REACH = 3, 3


def build_insult_transducer() -> Transducer:
    """Build a transducer that tags one insult, upweighting it after an intensifier."""

    def transition(state: str, role: TokenRole) -> Iterable[Arc]:
        if state == "matched":
            yield Arc(role, state)
            return
        yield Arc(role, "intensified" if role == TokenRole.INTENSIFIER else "waiting")
        if role == TokenRole.INSULT:
            yield Arc(
                TokenRole.MATCH,
                "matched",
                INTENSIFIED if state == "intensified" else 1.0,
            )

    return Transducer.explore(
        TokenRole, "waiting", transition, lambda state: state == "matched"
    )


def build_threat_transducer() -> Transducer:
    """Build a transducer that tags one harm verb shortly after an intent word.

    The match has a low weight unless it targets a person. The target may appear between the two
    words ("werde dich töten") or directly after the verb ("will hurt you").
    """

    def transition(state: str | tuple[int, bool], role: TokenRole) -> Iterable[Arc]:
        if isinstance(state, str):
            is_targeted = state == "unaimed" and role == TokenRole.TARGET
            yield Arc(role, "matched", TARGETED_THREAT_WEIGHT if is_targeted else 1.0)
            return
        remaining, is_targeted = state
        if role == TokenRole.INTENT:
            yield Arc(role, (THREAT_REACH, False))
        else:
            yield Arc(
                role,
                (
                    (remaining - 1, is_targeted or role == TokenRole.TARGET)
                    if remaining > 1
                    else (0, False)
                ),
            )
        if role == TokenRole.HARM and remaining:
            weight = THREATENING * (TARGETED_THREAT_WEIGHT if is_targeted else 1.0)
            yield Arc(TokenRole.MATCH, "matched" if is_targeted else "unaimed", weight)

    return Transducer.explore(
        TokenRole, (0, False), transition, lambda state: isinstance(state, str)
    )


def build_negation_transducer() -> Transducer:
    """Build a transducer that downweights a match shortly after a negation.

    A comma or a contrast word such as "but" ends the negation scope.
    """

    def transition(remaining: int, role: TokenRole) -> Iterable[Arc]:
        next_state = {TokenRole.NEGATION: NEGATION_REACH, TokenRole.CONTRAST: 0}.get(
            role, max(remaining - 1, 0)
        )
        yield Arc(
            role, next_state, NEGATED if remaining and role == TokenRole.MATCH else 1.0
        )

    return Transducer.explore(TokenRole, 0, transition)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that downweights a match inside quotes or after a reporting verb."""

    def transition(state: str, role: TokenRole) -> Iterable[Arc]:
        next_state = state
        if role == TokenRole.QUOTE:
            next_state = "own" if state == "quoted" else "quoted"
        elif role == TokenRole.REPORT and state == "own":
            next_state = "reported"
        yield Arc(
            role,
            next_state,
            REPORTED if state != "own" and role == TokenRole.MATCH else 1.0,
        )

    return Transducer.explore(TokenRole, "own", transition)


def target() -> Transducer:
    """Build a transducer that upweights a clause that addresses someone directly."""

    def transition(is_targeted: bool, role: TokenRole) -> Iterable[Arc]:
        yield Arc(role, is_targeted or role == TokenRole.TARGET)

    return Transducer.explore(
        TokenRole,
        False,
        transition,
        lambda is_targeted: TARGETED if is_targeted else 1.0,
    )


def build_clause_grammar() -> Transducer:
    """Combine the five transducers into one by union and composition."""
    return (
        build_insult_transducer()
        .union(build_threat_transducer())
        .compose(build_negation_transducer())
        .compose(build_reported_speech_transducer())
        .compose(target())
    )


def normalise_text(text: str) -> str:
    """Lowercase the text and replace curly apostrophes with ASCII ones."""
    return text.lower().replace("’", "'")


@dataclass(frozen=True)
class Lexicon:
    """Weights for additional insults: ``words`` match exactly and ``stems`` match as prefixes."""

    words: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)


class ClauseScorer:
    """Scores the clauses of a text with the abuse grammar."""

    CACHED_WORDS = 1 << 16

    def __init__(self, lexicon: Lexicon = Lexicon()) -> None:
        self._lexicon = lexicon
        self._stem_lengths = sorted({len(stem) for stem in lexicon.stems}, reverse=True)
        self._grammar = build_clause_grammar()
        self._role = lru_cache(self.CACHED_WORDS)(self._look_up)
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        builtin_triggers = (
            word
            for word, role in WORD_TO_ROLE.items()
            if role in (TokenRole.INSULT, TokenRole.HARM)
        )
        for trigger in (*builtin_triggers, *lexicon.words, *lexicon.stems):
            self._triggers.add_word(trigger)
        self._triggers.make_automaton()

    def weigh(self, text: str) -> tuple[list[float], int]:
        """Return the weight of each matching clause and the token count, including punctuation.

        Every accepting path requires an insult or a harm verb, so a text with neither skips
        tokenisation and reports a token count of 0.
        """
        text = normalise_text(text)
        if next(self._triggers.iter(text), None) is None:
            return [], 0
        tokens = list(map(self._role, TOKEN_PATTERN.findall(text)))
        weights = (
            self._grammar.total_weight(clause, TokenRole.MATCH)
            for clause in _find_candidate_clauses(tokens)
        )
        return [weight for weight in weights if weight], len(tokens)

    def _look_up(self, token: str) -> tuple[TokenRole, float]:
        if token in WORD_TO_ROLE:
            return WORD_TO_ROLE[token], 1.0
        if token in self._lexicon.words:
            return TokenRole.INSULT, self._lexicon.words[token]
        for length in self._stem_lengths:
            if len(token) > length and token[:length] in self._lexicon.stems:
                return TokenRole.INSULT, self._lexicon.stems[token[:length]]
        return TokenRole.OTHER, 1.0


def _find_candidate_clauses(
    tokens: list[tuple[TokenRole, float]],
) -> Iterator[list[tuple[TokenRole, float]]]:
    """Yield the clauses that contain an insult or harm verb. Open quotes close at a line break."""
    start = 0
    is_candidate = False
    in_quotes = False
    prefix = []
    default_role = TokenRole.OTHER
    indexed_roles = [
        (i, role) for i, (role, _) in enumerate(tokens) if role is not default_role
    ]
    for i, role in [*indexed_roles, (len(tokens), TokenRole.LINE_END)]:
        if role in (TokenRole.CLAUSE_END, TokenRole.LINE_END):
            if is_candidate:
                yield prefix + tokens[start:i]
            in_quotes = in_quotes and role == TokenRole.CLAUSE_END
            start = i + 1
            is_candidate = False
            prefix = [(TokenRole.QUOTE, 1.0)] * in_quotes
        elif role == TokenRole.QUOTE:
            in_quotes = not in_quotes
        elif role in (TokenRole.INSULT, TokenRole.HARM):
            is_candidate = True
