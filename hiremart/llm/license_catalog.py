"""Built-in licence catalog: short licences in full, long ones by digest and standard header, and one-line notices."""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, regexp_replace, transform

from hiremart.functions.columns import array_literal

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org>"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."""

# The `licenses.canonical_digest` of the published texts of long licences.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "acc272f515e2803ae2aeda5dbbd8cb28858475738856a55531ac8eefde08068e",
    "Artistic-1.0-Perl": "ec443afdc4066302c3b887107c853e1f9f53a7651a2deb7d7373a7902512d8d4",
    "CC0-1.0": "08bad3df6804fac50f40d9216510a9afa9c958bed537e1a48bfa29de62219b0e",
    "GFDL-1.2": "ea4ab74beafa7938e5c84e134ba41e32f58c16dacaab381b55361b967d8b08c8",
    "GFDL-1.3": "d4bee15dfcf68b98a49fe7a2a673a40e940ef020bcda1d7a18611cb0e9a4c7f3",
    "GPL-1.0": "1da8dedfb411e62e0357fb0ef8603b431b77c8ef489c7fafaa75b061a2bcf6d2",
    "GPL-2.0": "10b4507988011fa7f6230375df6a96310f444313fe59a7a91d31417f1b7afb2f",
    "GPL-3.0": "35f49c9341454322f49813e95bb90a010d44f75e02824149ba699ff0b509c750",
    "LGPL-2.0": "c960005a3da852b4712b207bac4ebf13a4935611be2c744457ddc160e032659b",
    "LGPL-2.1": "3c7bc9f1584696731c863f17e322ebf8a9ffdb1bdf45c2d6bc71c679a04164c0",
    "LGPL-3.0": "c6faab4c4dec51c1ed0b2b54c6e20238e279fc32f60c7326868bfe1e648a01c6",
    "MPL-1.1": "c914ac9c673b4852c5c8236e0bcfdc09f9cafa9124e3b9ece540c3842d497caf",
    "MPL-2.0": "1fba317dfc64d9bade9bdb8b854111b37f2f8ce25e50e4915c0efc9417456ed8",
}

# Digests of copies that stop after "END OF TERMS AND CONDITIONS", without the appendix on how to apply the licence.
TERMS_ONLY_DIGESTS = {
    "Apache-2.0": "bc702e29ede8eee330a74d010d800842156f6d040131cb64e4bebf3e4e9e4e89",
    "GPL-1.0": "3cf91dc4895680d76e8c3c3dca51eb56be1fc902a5771193004e80ae723aad9d",
    "GPL-2.0": "57259bb8c11ca14529c2b2d98515abef19bea143d947ccf567c0372eb9055132",
    "GPL-3.0": "f50d6619349c3c384e55454bc0c118119ad54e5a21099f48e3245dc4e5926908",
    "LGPL-2.0": "ca5a20e4fc51f2ecf48cef1eced4489ab142bcee4cb171364dda305d0a2222e2",
    "LGPL-2.1": "155442255319fe40c808e678eb240e94de3deff380e14869c7406d14be4bed94",
}

# Abbreviation, name and version of each GNU licence.
GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2.0"),
    ("GPL", "GNU General Public License", "3.0"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3.0"),
    ("AGPL", "GNU Affero General Public License", "3.0"),
)

# Creative Commons licence conditions, and the edition name of each version.
CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_EDITIONS = {"3.0": "Unported", "4.0": "International"}

# Aliases of the remaining licences, keyed by SPDX identifier.
LICENSE_ALIASES = {
    "0BSD": ["Zero-Clause BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "Zlib": [],
}

# Notices have the form "<subject> <verb> under <licence name>".
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This code is",
    "This file is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog. Each row has a `license` (SPDX identifier) and either a `text` or its `digest`."""
    single_row_df = spark.range(1, numPartitions=1)
    entries_df = single_row_df.select(
        explode(array_literal(list(_iter_license_texts()), "array<string>")).alias(
            "entry"
        )
    )
    titles_df = single_row_df.select(
        explode(array_literal(list(_iter_license_titles()), "array<string>")).alias(
            "entry"
        )
    )
    prefixes = [
        f"{subject} {verb} under "
        for subject, verb in product(NOTICE_SUBJECTS, NOTICE_VERBS)
    ]
    license_id = col("entry")[0].alias("license")
    text = col("entry")[1]
    notices = transform(
        array_literal([*prefixes, "License: "], "string"),
        lambda prefix: concat(prefix, text),
    )
    texts_df = entries_df.select(license_id, text.alias("text")).union(
        titles_df.select(license_id, explode(notices))
    )
    digests = array_literal(
        [*FULL_TEXT_DIGESTS.items(), *TERMS_ONLY_DIGESTS.items()], "array<string>"
    )
    digests_df = single_row_df.select(explode(digests).alias("entry")).select(
        license_id, col("entry")[1].alias("digest")
    )
    return texts_df.unionByName(digests_df, allowMissingColumns=True)


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from the `<license>.txt` files in a directory, such as the full texts of the SPDX licence list."""
    files_df = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace("_metadata.file_name", r"\.txt\z", "")
    return files_df.select(license_id.alias("license"), col("value").alias("text"))


def _get_license_names() -> dict[str, list[str]]:
    names = dict(LICENSE_ALIASES)
    for abbrev, name, version in GNU_LICENSES:
        names[f"{abbrev}-{version}"] = [
            f"{base_name}, version {version}"
            for base_name in (abbrev, f"GNU {abbrev}", name)
        ]
    for (abbrev, name), (version, edition) in product(
        CREATIVE_COMMONS_CONDITIONS.items(), CREATIVE_COMMONS_EDITIONS.items()
    ):
        names[f"CC-{abbrev}-{version}"] = [
            f"Creative Commons {name} {version} {suffix}" for suffix in ("", edition)
        ]
    return names


def _iter_license_titles() -> Iterator[tuple[str, str]]:
    for license_id, names in _get_license_names().items():
        for name in (license_id, *names):
            # Skip "a GPL", which would collide with "AGPL" once whitespace is removed.
            articles = ("", "the") if name.startswith("GPL") else ("", "the", "a")
            for article, suffix in product(
                articles, ("",) if "License" in name else ("", "License")
            ):
                yield license_id, f"{article} {name} {suffix}"


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    bodies = [
        ("MIT", MIT),
        ("ISC", ISC.format(condition=ISC_CONDITION)),
        ("0BSD", ISC.format(condition="")),
        ("BSD-2-Clause", BSD.format(third_clause="")),
        ("BSD-3-Clause", BSD.format(third_clause=BSD_THIRD_CLAUSE)),
        ("Zlib", ZLIB),
        ("Unlicense", UNLICENSE),
    ]
    yield from (
        (license_id, f"{title}\n{body}")
        for license_id, body in bodies
        for title_license_id, title in _iter_license_titles()
        if title_license_id == license_id
    )
    bodies += [("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MOZILLA_HEADER)]
    for (abbrev, name, version), work in product(GNU_LICENSES, ("program", "library")):
        bodies.append(
            (
                f"{abbrev}-{version}-or-later",
                GNU_HEADER.format(work=work, name=name, version=version),
            )
        )
    yield from bodies
    # Add first paragraphs to detect licences quoted inside longer texts. Skip BSD, whose variants share theirs.
    yield from (
        (license_id, body.split("\n\n")[0])
        for license_id, body in bodies
        if not license_id.startswith("BSD")
    )
    gnu_variant_ids = [
        f"{abbrev}-{version}-{suffix}"
        for abbrev, _, version in GNU_LICENSES
        for suffix in ("only", "or-later")
    ]
    yield from (
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in (*_get_license_names(), *gnu_variant_ids)
    )
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
