"""The template used to normalize each recording's JSON sidecar."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

REQUIRED = "REQUIRED"
NOT_AVAILABLE = "n/a"

# Maps template keys to the legacy names written by older export tools.
LEGACY_KEY_NAMES = {"InstitutionName": "RecordingInstitution"}


@dataclass(frozen=True)
class Template:
    """Sidecar keys in output order, with their default values. ``REQUIRED`` marks a key that must be supplied."""

    defaults: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=LEGACY_KEY_NAMES.copy)

    @property
    def keys(self) -> list[str]:
        """The keys in output order."""
        return list(self.defaults)


# The BIDS EEG sidecar keys in output order, with their defaults. Used when a study has no template of its own.
EEG_TEMPLATE = Template(
    {
        "TaskName": NOT_AVAILABLE,
        "TaskDescription": NOT_AVAILABLE,
        "Instructions": NOT_AVAILABLE,
        "InstitutionName": NOT_AVAILABLE,
        "InstitutionalDepartmentName": NOT_AVAILABLE,
        "SamplingFrequency": REQUIRED,
        "PowerLineFrequency": REQUIRED,
        "EEGChannelCount": NOT_AVAILABLE,
        "EOGChannelCount": NOT_AVAILABLE,
        "ECGChannelCount": NOT_AVAILABLE,
        "EMGChannelCount": NOT_AVAILABLE,
        "MiscChannelCount": NOT_AVAILABLE,
        "TriggerChannelCount": NOT_AVAILABLE,
        "EEGPlacementScheme": NOT_AVAILABLE,
        "EEGReference": REQUIRED,
        "EEGGround": NOT_AVAILABLE,
        "SoftwareFilters": REQUIRED,
        "HardwareFilters": NOT_AVAILABLE,
        "Manufacturer": NOT_AVAILABLE,
        "ManufacturersModelName": NOT_AVAILABLE,
        "SoftwareVersions": NOT_AVAILABLE,
        "DeviceSerialNumber": NOT_AVAILABLE,
        "HeadCircumference": NOT_AVAILABLE,
        "CapManufacturer": NOT_AVAILABLE,
        "CapManufacturersModelName": NOT_AVAILABLE,
        "RecordingDuration": NOT_AVAILABLE,
        "RecordingType": "continuous",
    }
)
