"""Standard notices and full texts of common licenses, keyed by SPDX identifier.

Long texts are stored verbatim in the `license_texts` directory. Licenses in the same family differ
by only a few words, so their notices are generated from a shared pattern.
"""

from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from typing import NamedTuple

UNKNOWN = "NOASSERTION"
PROPRIETARY = "LicenseRef-Proprietary"


class LicenseTemplate(NamedTuple):
    """Reference text for a license.

    `reservation` marks a rights-reserved statement. It grants nothing and appears in many
    open-source files, so any license grant takes precedence over it.
    """

    license: str
    text: str
    reservation: bool = False

    @property
    def family(self) -> str:
        return self.license.partition("-")[0]


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "Apache-1.1": "Apache Software License, Version 1.1",
    "Apache-2.0": "Apache License, Version 2.0",
    "Artistic-2.0": "Artistic License 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "BUSL-1.1": "Business Source License 1.1",
    "CDDL-1.0": "Common Development and Distribution License (CDDL), Version 1.0",
    "EPL-1.0": "Eclipse Public License v1.0",
    "EPL-2.0": "Eclipse Public License v2.0",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "SSPL-1.0": "Server Side Public License, version 1",
}

# GNU licenses as (short name, full name, version).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "1"),
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Library General Public License", "2"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
)
_GNU_GRANT = """This program is free software; you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation; either version {version} of
    the License, or (at your option) any later version."""
_GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
    WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
    PURPOSE. See the {name} for more details. You should have received a copy of the {name} along
    with this program."""

# Creative Commons licenses: names by code, and scopes by version.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# BSD license clauses.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
    display the following acknowledgement: This product includes software developed by the copyright
    holder."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
    with or without fee is hereby granted"""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
    REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
    EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
    ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

# Short licenses and standard headers as (grant, optional trailing disclaimer).
_GRANTS = {
    "0BSD": (_ISC_GRANT, _ISC_DISCLAIMER),
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    ),
    "BSD-2-Clause": (_BSD_CONDITIONS, _BSD_DISCLAIMER),
    "BSD-3-Clause": (f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", _BSD_DISCLAIMER),
    "BSD-4-Clause": (
        f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}",
        _BSD_DISCLAIMER,
    ),
    "ISC": (
        f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear
        in all copies.""",
        _ISC_DISCLAIMER,
    ),
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
        """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        """If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
        either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means.""",
    ),
    PROPRIETARY: (
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Proprietary and confidential.",
    ),
}


@cache
def default_templates() -> tuple[LicenseTemplate, ...]:
    """Return a template for each common variant of about fifty licenses."""
    paths = sorted((files(__package__) / "license_texts").iterdir(), key=str)
    return (
        *(
            LicenseTemplate(path.name.removesuffix(".txt"), path.read_text("utf-8"))
            for path in paths
        ),
        *(LicenseTemplate(license, text) for license, text in _generate_notices()),
        LicenseTemplate(PROPRIETARY, "All rights reserved.", reservation=True),
    )


def _generate_notices() -> Iterator[tuple[str, str]]:
    names = list(_LICENSE_NAMES.items())
    for license, (grant, disclaimer) in _GRANTS.items():
        yield from ((license, grant), (license, f"{grant} {disclaimer}"))
    for short_name, name, version in _GNU_LICENSES:
        license, grant = f"{short_name}-{float(version)}", _GNU_GRANT.format(
            name=name, version=version
        )
        yield from (
            (license, grant),
            (license, f"{grant} {_GNU_WARRANTY.format(name=name)}"),
        )
        names += (license, f"{name}, version {version}"), (
            license,
            f"{short_name} v{version}",
        )
    for license, name in names:
        yield from (
            (license, f"{verb} under the {name}.") for verb in ("Licensed", "Released")
        )
    for code, name in _CREATIVE_COMMONS.items():
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items():
            license, title = (
                f"CC-{code}-{version}",
                f"Creative Commons {name} {version}",
            )
            yield license, f"Licensed under CC {code} {version}."
            yield license, f"Licensed under the {title} License."
            yield license, f"This work is licensed under a {title} {scope} License."
            yield license, f"creativecommons.org/licenses/{code}/{version}/"
    yield "CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."
