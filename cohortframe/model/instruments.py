"""The eight questionnaires and their published scoring keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

ANY_ORDER = "any"


class MissingItemRule(Enum):
    """How an unanswered item contributes to a score when missing answers are allowed."""

    NULL = "null"
    ZERO = "zero"
    MIDPOINT = "midpoint"


@dataclass(frozen=True)
class ScoringKey:
    """The items in each score and the reverse-scored items, as 1-based positions in one item order."""

    scores: Mapping[str, tuple[int, ...]]
    reversed_items: tuple[int, ...] = ()


@dataclass(frozen=True, eq=False)
class Instrument:
    """A questionnaire: its item columns, its answer range and one scoring key per item order.

    ``order_column`` is the column in which a lab declares its item order, or ``None`` if there is only one order.
    """

    name: str
    items: tuple[str, ...]
    low: int
    high: int
    keys: Mapping[str, ScoringKey]
    order_column: str | None = None
    gap_rule: MissingItemRule = MissingItemRule.ZERO

    @property
    def sums(self) -> tuple[str, ...]:
        """Names of the item sums defined by the scoring keys, which are the same for every item order."""
        return tuple(next(iter(self.keys.values())).scores)

    @property
    def scores(self) -> tuple[str, ...]:
        """Names of the reported scores. Same as ``sums``, except for EHI, whose scores are derived from its two sums."""
        return ("ehi_handedness", "ehi_lq") if self is EHI else self.sums

    @property
    def answers_column(self) -> str:
        """Name of the array column that holds a response's parsed answers."""
        return f"{self.name}_answers"

    @property
    def status_column(self) -> str:
        """Name of the column that holds a response's scoring status."""
        return f"{self.name}_status"


def _numbered_columns(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{number}" for number in range(1, count + 1))


_ITEMS_1_TO_20 = tuple(range(1, 21))

KSS = Instrument(
    "kss",
    ("kss",),
    1,
    9,
    {ANY_ORDER: ScoringKey({"kss": (1,)})},
    gap_rule=MissingItemRule.NULL,
)

# The four positively worded CES-D items are expected to be reverse-scored in the input already.
CESD = Instrument(
    "cesd",
    _numbered_columns("cesd", 20),
    0,
    3,
    {ANY_ORDER: ScoringKey({"ces_d": _ITEMS_1_TO_20})},
)

# The study reverse-scores the same BIS/BAS positions in both item orders.
_BISBAS_REVERSED = tuple(number for number in range(1, 25) if number not in (2, 22))
BISBAS = Instrument(
    "bisbas",
    _numbered_columns("bisbas", 24),
    low=1,
    high=4,
    order_column="bisbas_order",
    keys={
        "general": ScoringKey(
            {
                "bis": (2, 8, 13, 16, 19, 22, 24),
                "bas_drive": (3, 9, 12, 21),
                "bas_funseek": (5, 10, 15, 20),
                "bas_rewardresponse": (4, 7, 14, 18, 23),
            },
            reversed_items=_BISBAS_REVERSED,
        ),
        "en-2": ScoringKey(
            {
                "bis": (1, 6, 10, 13, 15, 18, 20),
                "bas_drive": (4, 8, 12, 16),
                "bas_funseek": (2, 7, 9, 17),
                "bas_rewardresponse": (3, 5, 11, 14, 19),
            },
            reversed_items=_BISBAS_REVERSED,
        ),
    },
)

EHI = Instrument(
    "ehi",
    _numbered_columns("ehi_l", 10) + _numbered_columns("ehi_r", 10),
    low=0,
    high=2,
    keys={
        ANY_ORDER: ScoringKey(
            {"ehi_left": _ITEMS_1_TO_20[:10], "ehi_right": _ITEMS_1_TO_20[10:]}
        )
    },
)

BFI = Instrument(
    "bfi",
    _numbered_columns("bfi", 15),
    low=1,
    high=7,
    order_column="bfi_order",
    gap_rule=MissingItemRule.MIDPOINT,
    keys={
        "": ScoringKey(
            {
                "bfi_ext": (1, 6, 11),
                "bfi_agr": (2, 7, 12),
                "bfi_con": (3, 8, 13),
                "bfi_neg": (4, 9, 14),
                "bfi_ope": (5, 10, 15),
            },
            reversed_items=(1, 3, 7, 8, 10, 14),
        ),
        "ger-1": ScoringKey(
            {
                "bfi_ext": (2, 6, 9),
                "bfi_agr": (3, 7, 13),
                "bfi_con": (1, 8, 12),
                "bfi_neg": (5, 11, 15),
                "bfi_ope": (4, 10, 14),
            },
            reversed_items=(3, 6, 8, 15),
        ),
        "en-1": ScoringKey(
            {
                "bfi_ext": (4, 5, 6),
                "bfi_agr": (10, 11, 12),
                "bfi_con": (13, 14, 15),
                "bfi_neg": (1, 2, 3),
                "bfi_ope": (7, 8, 9),
            },
            reversed_items=(3, 6, 10, 14),
        ),
    },
)

PANAS = Instrument(
    "panas",
    _numbered_columns("panas_s", 20),
    low=1,
    high=5,
    order_column="panas_order",
    keys={
        "en-1": ScoringKey(
            {
                "panas_s_na": (2, 4, 6, 7, 8, 11, 13, 15, 18, 20),
                "panas_s_pa": (1, 3, 5, 9, 10, 12, 14, 16, 17, 19),
            }
        ),
        "ger-1": ScoringKey(
            {
                "panas_s_na": (2, 5, 7, 8, 9, 12, 14, 16, 19, 20),
                "panas_s_pa": (1, 3, 4, 6, 10, 11, 13, 15, 17, 18),
            }
        ),
    },
)

_STAI_STATE_KEY = ScoringKey(
    {"stai_t_state": _ITEMS_1_TO_20},
    reversed_items=(1, 2, 5, 8, 10, 11, 15, 16, 19, 20),
)
STAI_STATE = Instrument(
    "stai_state",
    _numbered_columns("stai_s", 20),
    low=1,
    high=4,
    order_column="stai_order",
    gap_rule=MissingItemRule.MIDPOINT,
    keys={"ger-1": _STAI_STATE_KEY, "en-1": _STAI_STATE_KEY},
)

STAI_TRAIT = Instrument(
    "stai_trait",
    _numbered_columns("stai_t", 20),
    low=1,
    high=4,
    order_column="stai_order",
    gap_rule=MissingItemRule.MIDPOINT,
    keys={
        "ger-1": ScoringKey(
            {"stai_t_trait": _ITEMS_1_TO_20}, reversed_items=(1, 6, 7, 10, 13, 16, 19)
        ),
        "en-1": ScoringKey(
            {"stai_t_trait": _ITEMS_1_TO_20},
            reversed_items=(1, 3, 6, 7, 10, 13, 14, 16, 19),
        ),
    },
)

BATTERY = (KSS, CESD, BISBAS, EHI, BFI, PANAS, STAI_STATE, STAI_TRAIT)

# Multi-item instruments, where each score sums several ratings of one trait.
RATING_SCALES = (CESD, BISBAS, BFI, PANAS, STAI_STATE, STAI_TRAIT)

ITEM_COLUMNS = tuple(item for instrument in BATTERY for item in instrument.items)
