"""Common licences by SPDX identifier: full text for short licences, standard notices for the rest."""

from __future__ import annotations

from itertools import product

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0-or-later": _GNU_HEADER.format(kind="Affero General", version=3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0-or-later": _GNU_HEADER.format(kind="General", version=2),
    "GPL-3.0-or-later": _GNU_HEADER.format(kind="General", version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0-or-later": _GNU_HEADER.format(kind="Lesser General", version=3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Aliases used for each licence in titles and notices, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    **{
        f"{acronym}-{version}.0-only": [
            f"GNU {kind} Public License, version {version}",
            f"GNU {kind} Public License v{version}.0",
            f"{acronym}v{version}",
        ]
        for acronym, kind, version in (
            ("GPL", "General", 2),
            ("GPL", "General", 3),
            ("LGPL", "Lesser General", 3),
            ("AGPL", "Affero General", 3),
        )
    },
    **{
        f"CC-BY{use}{sharing}-{version}": [
            f"Creative Commons Attribution{use_name}{sharing_name} {version} {jurisdiction}"
        ]
        for use, use_name in (("", ""), ("-NC", "-NonCommercial"))
        for sharing, sharing_name in (
            ("", ""),
            ("-SA", "-ShareAlike"),
            ("-ND", "-NoDerivatives"),
        )
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
    },
}

# Phrases that precede the licence name in a one-sentence notice.
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "the", "a")


def build_license_variants() -> list[tuple[str, str]]:
    """Return (licence, text) pairs covering each licence's notices and its terms, with and without a title."""
    variants = list(LICENSE_TEXTS.items())
    for license_id in sorted({*LICENSE_TEXTS, *LICENSE_NAMES}):
        variants.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for title in product(
            _ARTICLES, [license_id, *LICENSE_NAMES.get(license_id, [])], ("", "License")
        ):
            variants += [
                (license_id, " ".join((*prefix, *title)))
                for prefix in product(_SUBJECTS, _VERBS)
            ]
            if license_id in LICENSE_TEXTS:
                variants.append(
                    (license_id, f"{' '.join(title)}\n{LICENSE_TEXTS[license_id]}")
                )
    return variants
