"""The data dictionary: column definitions for the roster and the seven phenotype tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

ID_COLUMN = "participant_id"


@dataclass(frozen=True)
class Field:
    """A study table column: categorical if it has ``codes``, numeric if it has ``bounds``, otherwise free text.

    ``anchors`` are the labels for the points of a rating scale.
    """

    name: str
    long_name: str = ""
    description: str = ""
    bounds: tuple[int, int] | None = None
    is_integer: bool = False
    codes: Mapping[str, str] = field(default_factory=dict)
    units: str | None = None
    file_spelling: str | None = None
    anchors: tuple[str, ...] = ()

    @property
    def header(self) -> str:
        """The column name used in file headers."""
        return self.file_spelling or self.name

    @property
    def levels(self) -> dict[str, str]:
        """A mapping from each code or rating scale point to its label."""
        return dict(self.codes) or {
            str(self.bounds[0] + offset): label
            for offset, label in enumerate(self.anchors)
        }

    @property
    def entry(self) -> dict:
        """The column's entry in a JSON data dictionary."""
        entry = {"LongName": self.long_name} if self.long_name else {}
        entry["Description"] = self.description
        if self.units:
            entry["Units"] = self.units
        if self.bounds:
            entry["Minimum"], entry["Maximum"] = self.bounds
        if self.levels:
            entry["Levels"] = self.levels
        return entry


ID_FIELD = Field(
    ID_COLUMN,
    "Participant",
    "Label of the participant, equal to the name of their subject folder",
)


@dataclass(frozen=True)
class Table:
    """The schema of a study table: the participant ID, followed by ``fields``."""

    name: str
    fields: tuple[Field, ...]

    @property
    def is_roster(self) -> bool:
        """Whether this is the participants table rather than a phenotype table."""
        return self.name == "participants"

    @property
    def file_name(self) -> str:
        """The table's file path, relative to the dataset root."""
        return f"{self.name}.tsv" if self.is_roster else f"phenotype/{self.name}.tsv"

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names, excluding the participant ID."""
        return tuple(column.name for column in self.fields)

    @property
    def header(self) -> tuple[str, ...]:
        """The column names in the file's header row."""
        return (ID_COLUMN, *(column.header for column in self.fields))

    @property
    def dictionary(self) -> dict[str, dict]:
        """The JSON data dictionary that accompanies the table's file."""
        return {column.header: column.entry for column in (ID_FIELD, *self.fields)}

    def with_header(self, header: Iterable[str]) -> Table:
        """Return the schema matching a file's header. Columns missing from the data dictionary are free text."""
        fields_by_header = {column.header: column for column in self.fields}
        names = [name for name in dict.fromkeys(header) if name != ID_COLUMN]
        return Table(
            self.name,
            tuple(fields_by_header.get(name) or Field(name) for name in names),
        )

    def completing(self, header: Iterable[str]) -> Table:
        """Return the ``with_header`` schema, with any columns missing from the file appended.

        Unknown columns are prefixed with the table name to avoid name collisions when tables are joined.
        """
        fields = (
            (
                column
                if column in self.fields
                else Field(f"{self.name}.{column.name}", file_spelling=column.name)
            )
            for column in self.with_header([*header, *self.header]).fields
        )
        return Table(self.name, tuple(fields))


def _score_field(
    name: str, long_name: str, description: str, low: int, high: int, **kwargs: object
) -> Field:
    return Field(
        name,
        long_name,
        description,
        (low, high),
        is_integer=True,
        units="points",
        **kwargs,
    )


def _subscale_field(
    name: str, title: str, scale: str, low: int, high: int, **kwargs: object
) -> Field:
    return _score_field(
        name,
        f"{title}: {scale}",
        f"Sum of the keyed items; higher means more {scale}",
        low,
        high,
        **kwargs,
    )


# The study's category codes for sex and handedness.
_SEX_CODES = {"m": "male", "f": "female", "o": "other"}
_HANDEDNESS_CODES = {"l": "left", "r": "right", "a": "ambidextrous"}

# Labels for points 1 to 9 of the sleepiness scale.
_SLEEPINESS_ANCHORS = (
    "extremely alert",
    "very alert",
    "alert",
    "fairly alert",
    "neither alert nor sleepy",
    "showing some signs of sleepiness",
    "sleepy, but staying awake takes no effort",
    "sleepy, and staying awake takes some effort",
    "very sleepy, and fighting to stay awake",
)

_BISBAS_TITLE = "Behavioural Inhibition and Activation Scales"
_EHI_TITLE = "Edinburgh Handedness Inventory"
_BFI_TITLE = "Big Five Inventory, short form"
_PANAS_TITLE = "Positive and Negative Affect Schedule"
_STAI_TITLE = "State-Trait Anxiety Inventory"

ROSTER = Table(
    "participants",
    (
        Field("species", "Species", "Binomial species name"),
        Field(
            "age",
            "Age",
            "Age in completed years",
            (0, 120),
            is_integer=True,
            units="year",
        ),
        Field("sex", "Sex", "Self-reported sex", codes=_SEX_CODES),
        Field(
            "handedness",
            "Handedness",
            "Preferred hand, from the handedness inventory",
            codes=_HANDEDNESS_CODES,
        ),
        Field(
            "replication", "Sub-study", "Sub-study in which the participant took part"
        ),
        Field("lab", "Laboratory", "Code of the lab that tested the participant"),
    ),
)

PHENOTYPE_TABLES = (
    Table(
        "kss",
        (
            _score_field(
                "kss",
                "Karolinska Sleepiness Scale",
                "Sleepiness at testing",
                1,
                9,
                anchors=_SLEEPINESS_ANCHORS,
            ),
        ),
    ),
    Table(
        "ces",
        (
            _score_field(
                "ces_d",
                "Center for Epidemiologic Studies Depression Scale",
                "Sum of 20 symptom items",
                0,
                60,
            ),
        ),
    ),
    Table(
        "bisbas",
        (
            _subscale_field("bis", _BISBAS_TITLE, "inhibition", 7, 28),
            _subscale_field("bas_drive", _BISBAS_TITLE, "drive", 4, 16),
            _subscale_field("bas_funseek", _BISBAS_TITLE, "fun seeking", 4, 16),
            _subscale_field(
                "bas_rewardresponse", _BISBAS_TITLE, "response to reward", 5, 20
            ),
        ),
    ),
    Table(
        "ehi",
        (
            Field(
                "ehi_handedness",
                f"{_EHI_TITLE}: preferred hand",
                "The quotient cut at -40 and 40",
                codes=_HANDEDNESS_CODES,
            ),
            Field(
                "ehi_lq",
                f"{_EHI_TITLE}: laterality quotient",
                "From all left to all right",
                (-100, 100),
                units="percent",
            ),
        ),
    ),
    Table(
        "bfi_s",
        (
            _subscale_field("bfi_ext", _BFI_TITLE, "extraversion", 3, 21),
            _subscale_field("bfi_agr", _BFI_TITLE, "agreeableness", 3, 21),
            _subscale_field("bfi_con", _BFI_TITLE, "conscientiousness", 3, 21),
            _subscale_field("bfi_neg", _BFI_TITLE, "negative emotionality", 3, 21),
            _subscale_field("bfi_ope", _BFI_TITLE, "openness", 3, 21),
        ),
    ),
    Table(
        "panas_state",
        (
            _subscale_field(
                "panas_s_na",
                _PANAS_TITLE,
                "momentary negative affect",
                10,
                50,
                file_spelling="panas_s_NA",
            ),
            _subscale_field(
                "panas_s_pa",
                _PANAS_TITLE,
                "momentary positive affect",
                10,
                50,
                file_spelling="panas_s_PA",
            ),
        ),
    ),
    Table(
        "stai_t",
        (
            _subscale_field(
                "stai_t_state", _STAI_TITLE, "anxiety at the time of testing", 20, 80
            ),
            _subscale_field("stai_t_trait", _STAI_TITLE, "anxiety in general", 20, 80),
        ),
    ),
)

STUDY_TABLES = (ROSTER, *PHENOTYPE_TABLES)
FIELDS = {column.name: column for table in STUDY_TABLES for column in table.fields}
SCORES = tuple(name for table in PHENOTYPE_TABLES for name in table.columns)
NUMERIC_SCORES = tuple(name for name in SCORES if FIELDS[name].bounds)
INTEGER_SCORES = tuple(name for name in SCORES if FIELDS[name].is_integer)
