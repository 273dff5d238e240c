"""Default notice templates for the license scan."""


def _build_gnu_notices(family: str, title: str, version: str) -> tuple[str, ...]:
    """Return the SPDX tag, one-line notice, and "or later" and version-only headers for a GNU license."""
    short_version = version.removesuffix(".0")
    return (
        f"SPDX-License-Identifier: {family}-{version}",
        f"GNU {title} Public License, version {short_version}.",
        f"GNU {title} Public License as published by the Free Software Foundation, either version {short_version} of the",
        f"GNU {title} Public License as published by the Free Software Foundation, version {short_version}.",
    )


def _build_creative_commons_notices(terms: str, title: str) -> tuple[str, ...]:
    return (
        f"SPDX-License-Identifier: CC-{terms}-4.0",
        f"Licensed under CC {terms} 4.0.",
        f"Creative Commons {title} 4.0 International License",
    )


# Maps each license (by SPDX identifier, where one exists) to its common one-line notices and standard header.
NOTICES = {
    "AGPL-3.0": _build_gnu_notices("AGPL", "Affero General", "3.0"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ("CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
    "GPL-2.0": _build_gnu_notices("GPL", "General", "2.0"),
    "GPL-3.0": _build_gnu_notices("GPL", "General", "3.0"),
    "ISC": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "LGPL": (
        "under the terms of the GNU Lesser General Public License",
        *_build_gnu_notices("LGPL", "Library General", "2.0"),
        *_build_gnu_notices("LGPL", "Lesser General", "2.1"),
        *_build_gnu_notices("LGPL", "Lesser General", "3.0"),
    ),
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Unlicense": (
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    "all-rights-reserved": ("All rights reserved.",),
}
