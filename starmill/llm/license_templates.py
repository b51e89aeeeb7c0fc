"""Text templates for detecting license names and notices in documents."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A phrase that identifies a license. Matching ignores ASCII case and ASCII punctuation.

    ``tolerance`` is the fraction of words that may be substituted, deleted or inserted. A match must contain every
    phrase in ``marks`` exactly, which distinguishes notices that differ only in a name or version.
    """

    label: str
    text: str
    tolerance: float = 0.0
    marks: tuple[str, ...] = ()


BASE_TEMPLATES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)

# The names and SPDX tags of common licenses, which must match exactly.
LICENSE_NAMES = {
    "agpl-3": (
        "GNU Affero General Public License version 3",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "all-rights-reserved": (
        "all rights reserved",
        "tous droits réservés",
        "TOUS DROITS RÉSERVÉS",
        "alle Rechte vorbehalten",
        "todos los derechos reservados",
    ),
    "apache-2": (
        "Apache License 2.0",
        "Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": ("BSD 2-Clause", "BSD 3-Clause", "under the BSD license"),
    "cc-by": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution 4.0",
    ),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial",),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0",),
    "gfdl": ("GNU Free Documentation License",),
    "gpl-2": (
        "GNU General Public License version 2",
        "GNU GPL v2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "gpl-3": (
        "GNU General Public License version 3",
        "GNU GPL v3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "isc": ("under the ISC license", "SPDX-License-Identifier: ISC"),
    "lgpl": ("GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"),
    "mit": ("terms of the MIT license", "SPDX-License-Identifier: MIT"),
    "mpl-2": (
        "Mozilla Public License 2.0",
        "Mozilla Public License version 2",
        "SPDX-License-Identifier: MPL-2.0",
    ),
}


def _build_gnu_notice(label: str, name: str, version: int) -> LicenseTemplate:
    text = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License"
    )
    return LicenseTemplate(label, text, 0.2, (name, f"version {version}"))


# Standard license notices. These use fuzzy matching because they are often slightly reworded.
NOTICE_TEMPLATES = (
    _build_gnu_notice("agpl-3", "GNU Affero General Public License", 3),
    _build_gnu_notice("gpl-2", "GNU General Public License", 2),
    _build_gnu_notice("gpl-3", "GNU General Public License", 3),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        0.2,
        ("Apache",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.2,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        0.2,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        0.2,
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        0.2,
        ("Mozilla",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.2,
    ),
)

TEMPLATES = (
    *BASE_TEMPLATES,
    *(
        LicenseTemplate(label, name)
        for label, names in LICENSE_NAMES.items()
        for name in names
    ),
    *NOTICE_TEMPLATES,
)
