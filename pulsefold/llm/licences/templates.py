"""Built-in licence templates: one-line notices, titles, standard headers and short licences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Common prefixes of one-line licence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)

# Creative Commons licence elements and their valid combinations.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_TITLES = {
    variant: f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, variant.split('-')))} 4.0"
    for variant in _CC_VARIANTS
}

# The name, version and date of each GNU licence.
_GNU_LICENCES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

# Licence names used in notices, keyed by SPDX identifier. Here and below, square brackets mark the
# required phrase that distinguishes a licence from similar ones.
_LICENCE_NAMES = {
    "Apache-2.0": ["the [Apache License, Version 2.0]", "the [Apache 2.0] License"],
    "BSD-2-Clause": ["the [BSD 2-Clause] License"],
    "BSD-3-Clause": ["the [BSD 3-Clause] License"],
    "CC0-1.0": ["[CC0 1.0] Universal"],
    "ISC": ["[the ISC] License"],
    "MIT": ["[the MIT] License"],
    "MPL-2.0": ["the [Mozilla Public License, version 2.0]"],
    **{
        f"CC-{variant}-4.0": [
            f"[CC {variant} 4.0]",
            f"a [{title}] International License",
        ]
        for variant, title in _CC_TITLES.items()
    },
    **{
        licence: [f"the [{name}, version {version}]"]
        for licence, (name, version, _) in _GNU_LICENCES.items()
    },
}

# Licence texts and standard headers, as officially published.
_APACHE_HEADER = """
Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
[{name} as published by the Free Software Foundation, either version {number}] of the License, or
(at your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

TEMPLATES = (
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
    ("ISC", _ISC),
    ("MIT", _MIT),
    ("MPL-2.0", _MPL_HEADER),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (licence, _GNU_HEADER.format(work=work_type, name=name, number=version))
        for licence, (name, version, _) in _GNU_LICENCES.items()
        for work_type in ("program", "library")
    ),
    (
        "Apache-2.0",
        "[Apache License Version 2.0, January 2004] http://www.apache.org/licenses/",
    ),
    ("CC0-1.0", "[CC0 1.0 Universal]"),
    ("MPL-2.0", "[Mozilla Public License Version 2.0]"),
    *(
        (licence, "[{} Version {}, {}]".format(*title))
        for licence, title in _GNU_LICENCES.items()
    ),
    *(
        (f"CC-{variant}-4.0", f"[{title}] International Public License")
        for variant, title in _CC_TITLES.items()
    ),
    *((licence, f"SPDX-License-[Identifier: {licence}]") for licence in _LICENCE_NAMES),
    *(
        (licence, f"{prefix} {name}.")
        for licence, names in _LICENCE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with `licence`, `text` and `phrase` columns."""
    licences, texts = (F.lit(list(column)) for column in zip(*TEMPLATES))
    rows = F.inline(F.arrays_zip(licences, texts)).alias("licence", "text")
    phrase = F.regexp_extract("text", r"\[(.*)\]", 1)
    return spark.range(1, numPartitions=1).select(rows).withColumn("phrase", phrase)
