"""License detection templates: common one-line notices and the opening text of the licenses themselves."""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")


class Template(NamedTuple):
    """One variant of a license notice. ``license`` is the SPDX identifier where one exists."""

    license: str
    category: str
    text: str


# Maps each license to its category, followed by the names used for it in notices.
LICENSE_NAMES = {
    "AGPL-3.0": (
        "copyleft",
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL v3",
    ),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": ("restricted", "CC BY-NC-ND 4.0"),
    "CC-BY-NC-SA-4.0": ("restricted", "CC BY-NC-SA 4.0"),
    "CC-BY-ND-4.0": ("restricted", "CC BY-ND 4.0"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0"),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    "ISC": ("permissive", "the ISC License"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "MIT": ("permissive", "the MIT License"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "Unlicense": ("public_domain", "the Unlicense"),
}

GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License"
)
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Grant clauses from the license texts or their standard headers.
GRANTS = {
    "AGPL-3.0": GNU_GRANT.format("Affero General", 3),
    "BSD-2-Clause": BSD_GRANT,
    "BSD-3-Clause": f"{BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be "
    "used to endorse or promote products derived from this software without specific prior written permission.",
    "GPL-2.0": GNU_GRANT.format("General", 2),
    "GPL-3.0": GNU_GRANT.format("General", 3),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": GNU_GRANT.format("Lesser General", 2.1),
    "LGPL-3.0": GNU_GRANT.format("Lesser General", 3),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    Template("All-Rights-Reserved", "proprietary", "All rights reserved."),
    *(
        Template(name, category, f"{verb} under {alias}.")
        for name, (category, *aliases) in LICENSE_NAMES.items()
        for alias in aliases
        for verb in ("Distributed", "Licensed", "Released")
    ),
    *(
        Template(name, category, f"SPDX-License-Identifier: {name}")
        for name, (category, *_) in LICENSE_NAMES.items()
    ),
    *(Template(name, LICENSE_NAMES[name][0], text) for name, text in GRANTS.items()),
)

# Every template matches this pattern (case-insensitively), so only the text around a match needs scanning.
CUE_PATTERN = r"licen[cs]|permission|redistribut|rights\W+reserved|public\W+domain|\b(?:a?gpl|cc0|cc\W+by)\b"

# Words that change a license's meaning when inserted, deleted or replaced. Parts of license
# identifiers and numbers in a template are treated the same way.
NEGATIONS = frozenset("longer neither never no nor not t".split())
DECISIVE_WORDS = NEGATIONS | frozenset(
    "affero commercial except lesser mozilla noderivatives non noncommercial only sell sharealike".split()
)
