"""Standard license notices, as (SPDX identifier, notice text) pairs.

Phrases between « and » distinguish similar licenses. To match, a text must contain each one contiguously.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_SCOPES = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""
_BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted"
_BSD_2 = f"""{_BSD_GRANT} provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution"""
_BSD_3 = f"""{_BSD_2}. Neither the name of the copyright holder nor the names of its contributors may be used to
«endorse or promote» products derived from this software without specific prior written permission"""

_SINGLE_LICENSES = (
    ("Apache-1.1", "The «Apache Software License», «Version 1.1»"),
    ("Apache-2.0", "Licensed under the «Apache License», Version «2.0»"),
    ("Apache-2.0", "«apache.org/licenses/LICENSE-2.0»"),
    ("Artistic-2.0", "under the terms of the «Artistic License 2.0»"),
    ("BSD", _BSD_GRANT),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    ("BSL-1.0", "Distributed under the «Boost Software License», Version «1.0»"),
    ("BUSL-1.1", "«Business Source License 1.1»"),
    ("CC0-1.0", "«CC0 1.0» Universal Public Domain Dedication"),
    (
        "CDDL",
        "subject to the terms of the «Common Development and Distribution License»",
    ),
    ("EPL-1.0", "made available under the terms of the «Eclipse Public License» «1.0»"),
    ("EPL-1.0", "made available under the terms of the «Eclipse Public License v1.0»"),
    ("EPL-2.0", "made available under the terms of the «Eclipse Public License» «2.0»"),
    (
        "GFDL",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the «GNU Free»",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("MIT", "Licensed under the «MIT License»"),
    ("MIT", "Released under the «MIT License»"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("MIT", _MIT),
    (
        "MPL-1.1",
        "The contents of this file are subject to the «Mozilla Public License» Version «1.1»",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the «Mozilla Public License», v. «2.0»",
    ),
    ("ODbL-1.0", "made available under the «Open Database License»"),
    ("Proprietary", "All rights reserved"),
    (
        "Unlicense",
        "This is free and «unencumbered software» released into the public domain",
    ),
    (
        "Zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original",
    ),
)


def _generate_cc_notices() -> Iterator[tuple[str, str]]:
    for kind in _CC_KINDS:
        for version, scope in _CC_SCOPES.items():
            name = f"CC-{kind}-{version}"
            terms = "-".join(map(_CC_TERMS.get, kind.split("-")))
            terms = (
                terms
                if version == "4.0"
                else terms.replace("NoDerivatives", "NoDerivs")
            )
            yield name, f"«CC {kind} {version}»"
            yield name, f"Licensed under «CC {kind} {version}»"
            yield name, f"Creative «Commons {terms} {version}» {scope} License"
            yield name, f"«creativecommons.org/licenses/{kind}/{version}»"


def _generate_gnu_notices() -> Iterator[tuple[str, str]]:
    for family, title, versions in _GNU_LICENSES:
        yield family, f"licensed under the «{title}»"
        yield family, f"«{title}» as published by the Free Software Foundation"
        for version in versions:
            name = f"{family}-{float(version)}"
            yield name, f"licensed under the «{title}», «version {version}»"
            yield name, f"«{title}» as published by the Free Software Foundation, either «version {version}»"


_TEXT_NOTICES = (*_SINGLE_LICENSES, *_generate_gnu_notices(), *_generate_cc_notices())
_NON_SPDX_LICENSES = {
    "BSD",
    "CDDL",
    "Proprietary",
    *(family for family, _, _ in _GNU_LICENSES),
}
LICENSE_NOTICES = (
    *_TEXT_NOTICES,
    *(
        (name, f"«SPDX-License-Identifier: {name}»")
        for name in dict(_TEXT_NOTICES)
        if name not in _NON_SPDX_LICENSES
    ),
)


def read_notices(folder: str) -> list[tuple[str, str]]:
    """Read full license texts from a local folder, named by file, to extend or replace ``LICENSE_NOTICES``."""
    files = sorted(path for path in Path(folder).iterdir() if path.is_file())
    return [
        (path.name.removesuffix(".txt"), path.read_text(encoding="utf-8"))
        for path in files
    ]
