"""Toxic clause grammar, composed from five small weighted transducers over word classes.

The first two emit ``abuse`` and ``threat`` matches. The other three weight each match by its clause
context: target, negation and reported speech.
"""

from functools import reduce

from closecall.llm.transducers import Transducer, compose, build_transducer

# English cue words and punctuation by class. Any other word is an "insult" or a plain "word".
CUES = {
    "intensifier": "absolute bloody complete damn fucking really so such total totally utter utterly very",
    "intent": "'ll deserve deserves going gonna hope must ought shall should wanna want will wish",
    "violence": "beat choke destroy hang hurt kill lynch murder punch rape shoot stab strangle torture",
    "harm": "beaten burn dead die hanged killed rot shot suffer",
    "you": "u ur ya you your yourself yourselves",
    "person": "he her him she them they",
    "negation": "ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody nor not shouldn't "
    "wasn't weren't won't wouldn't",
    "report": "according alleged called calling calls claimed claims quoted reported said says shouted told "
    "tweeted wrote yelled",
    "quote": '" « » “ ”',
    "break": ". ! ? ; although but however whereas",
}
CUE_TO_CLASS = {
    cue: word_class for word_class, cues in CUES.items() for cue in cues.split()
} | {"\n": "line"}
MATCH_TYPES = ("abuse", "threat")
CLAUSE_END_CLASSES = ("break", "line")
WORD_CLASSES = (*CUES, "line", "insult", "word")

# Common English insults. Unless training raises its weight, a single one is toxic only if it targets someone.
SEED_INSULTS = dict.fromkeys(
    "asshole bastard bitch clown cretin disgusting dumb filth fool freak garbage idiot idiots imbecile jerk loser "
    "losers moron morons pathetic pig scum scumbag stupid trash ugly useless vermin worthless".split(),
    0.2,
)

INTENSIFIER_WEIGHT = 1.25
STATED_THREAT, BARE_THREAT = 0.9, 0.14
TARGET_WEIGHTS = {"nobody": 1.0, "person": 1.6, "you": 2.0}
DENIED, REPORTED = 0.05, 0.1
# Maximum gap between the parts of a threat, and the scope of a negation, both in words.
THREAT_GAP, NEGATION_SCOPE = 2, 4

# State transitions for the threat patterns "I will - hurt - you", "you - should - die" and a bare "hurt - you".
THREAT_TRANSITIONS = {
    "idle": {
        "you": "addressed",
        "person": "addressed",
        "intent": "intending",
        "violence": "violent",
    },
    "addressed": {"intent": "wishing"},
    "intending": {"violence": "resolved", "you": "wishing", "person": "wishing"},
    "wishing": {"violence": "resolved", "intent": "wishing"},
}
THREAT_COMPLETION_SCORES = {
    ("wishing", "harm"): STATED_THREAT,
    ("resolved", "you"): STATED_THREAT,
    ("resolved", "person"): STATED_THREAT,
    ("violent", "you"): BARE_THREAT,
    ("violent", "person"): BARE_THREAT,
}


def insult(heated: bool, symbol: str) -> tuple[bool, str, float]:
    """Emit ``abuse`` for an insult, upweighted if it directly follows an intensifier or another insult."""
    if symbol == "insult":
        return True, "abuse", INTENSIFIER_WEIGHT if heated else 1.0
    return symbol == "intensifier", symbol, 1.0


def threat(state: tuple[str, int], symbol: str) -> tuple[tuple[str, int], str, float]:
    """Emit ``threat`` on the last word of a pattern that threatens a person or wishes them harm."""
    phase, gap = state
    if (phase, symbol) in THREAT_COMPLETION_SCORES:
        return ("idle", 0), "threat", THREAT_COMPLETION_SCORES[phase, symbol]
    if next_phase := THREAT_TRANSITIONS.get(phase, {}).get(
        symbol
    ) or THREAT_TRANSITIONS["idle"].get(symbol):
        return (next_phase, 0), symbol, 1.0
    should_reset = phase == "idle" or gap == THREAT_GAP or symbol in CLAUSE_END_CLASSES
    return ("idle", 0) if should_reset else (phase, gap + 1), symbol, 1.0


def target(aimed_at: str, symbol: str) -> tuple[str, str, float]:
    """Upweight abuse that follows a personal pronoun in the same clause, weighting second person highest."""
    if symbol in CLAUSE_END_CLASSES:
        return "nobody", symbol, 1.0
    if symbol in TARGET_WEIGHTS:
        return max(aimed_at, symbol, key=TARGET_WEIGHTS.get), symbol, 1.0
    return aimed_at, symbol, TARGET_WEIGHTS[aimed_at] if symbol == "abuse" else 1.0


def negation(scope: int, symbol: str) -> tuple[int, str, float]:
    """Downweight matches within ``NEGATION_SCOPE`` words after a negation in the same clause."""
    if symbol == "negation":
        return NEGATION_SCOPE, symbol, 1.0
    remaining = 0 if symbol in CLAUSE_END_CLASSES else max(scope - 1, 0)
    return remaining, symbol, DENIED if scope and symbol in MATCH_TYPES else 1.0


def reported_speech(
    state: tuple[bool, bool], symbol: str
) -> tuple[tuple[bool, bool], str, float]:
    """Downweight matches that follow a reporting verb or are inside quotation marks on the same line."""
    in_reported_speech, in_quote = state
    weight = (
        REPORTED if symbol in MATCH_TYPES and (in_reported_speech or in_quote) else 1.0
    )
    in_reported_speech = symbol == "report" or (
        in_reported_speech and symbol not in CLAUSE_END_CLASSES
    )
    in_quote = symbol != "line" and in_quote != (symbol == "quote")
    return (in_reported_speech, in_quote), symbol, weight


def build_clause_grammar() -> Transducer:
    """Compose the five transducers so that a text is scored in a single pass with one lookup per word."""
    stages = (
        (("idle", 0), threat),
        ("nobody", target),
        (0, negation),
        ((False, False), reported_speech),
    )
    transducers = [
        build_transducer(start, step, (*WORD_CLASSES, *MATCH_TYPES))
        for start, step in stages
    ]
    return reduce(compose, transducers, build_transducer(False, insult, WORD_CLASSES))
