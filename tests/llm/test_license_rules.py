"""License rules against texts made from their own patterns."""

import random
import re
from re import _parser as parser

from loadscope.llm.license_rules import license_rules
from loadscope.llm.licenses import scan_licenses


def _example(parts, rng) -> str:
    """A text that a parsed pattern matches, with random choices."""
    out = ""
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                out += chr(value)
            case "SUBPATTERN":
                out += _example(value[3], rng)
            case "BRANCH":
                out += _example(rng.choice(value[1]), rng)
            case "MAX_REPEAT":
                out += "".join(_example(value[2], rng) for _ in range(rng.randint(value[0], min(value[1], value[0] + 1))))
            case "IN":
                kind, value = rng.choice(value)
                out += chr(value if str(kind) == "LITERAL" else rng.randint(*value))
            case other:
                raise NotImplementedError(other)
    return out


def examples(pattern: str, n: int) -> list[str]:
    rng, parsed = random.Random(9), parser.parse(pattern)
    found = [" ".join(_example(parsed, rng).split()) for _ in range(4 * n)]
    return [text for text in found if re.fullmatch(pattern, text)][:n]


def test_every_match_holds_the_keyword():
    for _, _, label, keyword, pattern in license_rules():
        texts = examples(pattern, 50)
        assert texts and all(keyword in text for text in texts), (label, keyword, pattern)


def test_every_rule_finds_a_text_that_holds_only_its_match(spark):
    texts = [text for *_, pattern in license_rules() for text in examples(pattern, 2)]
    texts += ["Available under CC BY 4.0", "Released under the GPL v2", "Distributed under MIT", "This is in the public\ndomain, is in the public\ndomain"]
    found = scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r.text for r in found.where("size(detections) = 0").collect()] == []


#: Titles, identifiers and notices as they stand in real files, with the label each has to get.
REAL = """
apache-2.0   | Apache License, Version 2.0, January 2004
gpl-3.0      | GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007
gpl-2.0      | GNU GENERAL PUBLIC LICENSE Version 2, June 1991
lgpl-2.1     | GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999
agpl-3.0     | GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007
mpl-2.0      | Mozilla Public License Version 2.0
epl-2.0      | Eclipse Public License - v 2.0
bsl-1.0      | Boost Software License - Version 1.0 - August 17th, 2003
cddl         | COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0
eupl         | EUROPEAN UNION PUBLIC LICENCE v. 1.2
ofl-1.1      | SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007
epl-2.0      | SPDX-License-Identifier: EPL-2.0
bsl-1.0      | SPDX-License-Identifier: BSL-1.0
ofl-1.1      | SPDX-License-Identifier: OFL-1.1
eupl         | SPDX-License-Identifier: EUPL-1.2
cddl         | SPDX-License-Identifier: CDDL-1.0
osl-3.0      | SPDX-License-Identifier: OSL-3.0
odbl         | SPDX-License-Identifier: ODbL-1.0
upl-1.0      | SPDX-License-Identifier: UPL-1.0
ms-pl        | SPDX-License-Identifier: MS-PL
python-2.0   | SPDX-License-Identifier: PSF-2.0
wtfpl        | SPDX-License-Identifier: WTFPL
sspl-1.0     | SPDX-License-Identifier: SSPL-1.0
busl-1.1     | SPDX-License-Identifier: BUSL-1.1
mit          | SPDX-License-Identifier: MIT
gpl-2.0      | SPDX-License-Identifier: GPL-2.0-or-later
bsd-3-clause | SPDX-License-Identifier: BSD-3-Clause
cc-by-nc-nd  | SPDX-License-Identifier: CC-BY-NC-ND-4.0
cc-by-nc-sa  | This work is licensed under CC BY-NC-SA 4.0.
cc-by-nd     | Published under the CC-BY-ND 4.0 license
apache-2.0   | Licensed under the Apache License, Version 2.0 (the "License");
mit          | Licensed under the MIT license. See LICENSE in the project root.
lgpl-3.0     | Released under LGPLv3
"""


def test_real_titles_identifiers_and_notices(spark):
    rows = [tuple(cell.strip() for cell in line.split(" | ", 1)) for line in REAL.strip().splitlines()]
    found = scan_licenses(spark.createDataFrame(rows, "expected string, text string")).collect()
    assert [(r.text, [d.label for d in r.detections]) for r in found] == [(text, [label]) for label, text in rows]
