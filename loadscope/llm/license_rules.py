"""License signatures: patterns over lower-case words with single spaces.

``NAMES`` has a line for each license: its label, a keyword that every form of
its name holds, and a pattern for the name.  ``FORMS`` are the ways in which a
text refers to a license by name.  ``PASSAGES`` are titles of licenses and
phrases from their texts.
"""

from __future__ import annotations

VERSION = r"(?: ?v(?:ersion)? ?| )"

NAMES = """
mit              | mit         | (?:the )?mit(?: x11)?
mit-0            | attribution | mit no attribution
x11              | x11         | x11(?: mit)?
apache-1.1       | apache      | apache(?: software)?{v}1 1
apache-2.0       | apache      | apache(?: software)?(?: license)?{v}?2(?: 0)?
gpl-1.0          | gpl         | (?:gnu )?gpl{v}?1(?: 0)?
gpl-2.0          | gpl         | (?:gnu )?gpl{v}?2(?: 0)?
gpl-2.0          | general     | gnu general public license{v}2(?: 0)?
gpl-3.0          | gpl         | (?:gnu )?gpl{v}?3(?: 0)?
gpl-3.0          | general     | gnu general public license{v}3(?: 0)?
lgpl-2.0         | lgpl        | (?:gnu )?lgpl{v}?2(?: 0)?
lgpl-2.1         | lgpl        | (?:gnu )?lgpl{v}?2 1
lgpl-2.1         | lesser      | gnu lesser general public license{v}2 1
lgpl-3.0         | lgpl        | (?:gnu )?lgpl{v}?3(?: 0)?
lgpl-3.0         | lesser      | gnu lesser general public license{v}3(?: 0)?
lgpl             | lesser      | (?:gnu )?lesser general public
lgpl             | library     | (?:gnu )?library general public
agpl-3.0         | agpl        | (?:gnu )?agpl{v}?3(?: 0)?
agpl             | affero      | (?:gnu )?affero general public
gfdl             | free        | gnu free documentation
bsd-0            | clause      | (?:zero clause|0 clause) ?(?:bsd)?
bsd-0            | 0bsd        | 0bsd ?(?:bsd)?
bsd-2-clause     | bsd         | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)
bsd-3-clause     | bsd         | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)
bsd-4-clause     | bsd         | (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)
bsd              | bsd         | (?:bsd|bsd style)
isc              | isc         | (?:the )?isc
zlib             | zlib        | (?:zlib|zlib libpng)
libpng           | libpng      | libpng
mpl-1.1          | mozilla     | mozilla public license{v}1 1
mpl-2.0          | mozilla     | mozilla public license{v}2(?: 0)?
mpl              | mozilla     | mozilla public
mpl              | mpl         | mpl{v}?[12](?: [01])?
epl-1.0          | eclipse     | eclipse public license{v}1(?: 0)?
epl-2.0          | eclipse     | eclipse public license{v}2(?: 0)?
epl              | eclipse     | eclipse public
cddl             | common      | common development and distribution
cpl-1.0          | common      | common public
eupl             | european    | european union public
osl-3.0          | open        | open software
afl-3.0          | academic    | academic free
artistic-2.0     | artistic    | artistic license{v}?2(?: 0)?
artistic         | artistic    | artistic
bsl-1.0          | boost       | boost(?: software)?
unlicense        | unlicense   | (?:the )?unlicense
wtfpl            | want        | do what the fuck you want to public
cc0-1.0          | cc0         | cc0(?: 1 0)?
cc0-1.0          | creative    | creative commons zero
cc-by-nc-nd      | creative    | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa      | creative    | creative commons attribution non ?commercial share ?alike
cc-by-nc         | creative    | creative commons attribution non ?commercial
cc-by-nd         | creative    | creative commons attribution no ?deriv(?:ative)?s
cc-by-sa         | creative    | creative commons attribution share ?alike
cc-by            | creative    | creative commons attribution
cc-by-nc-nd      | cc          | cc by nc nd(?: [1234] [05])?
cc-by-nc-sa      | cc          | cc by nc sa(?: [1234] [05])?
cc-by-nd         | cc          | cc by nd(?: [1234] [05])?
cc-by-sa         | cc          | cc by sa(?: [1234] [05])?
cc-by-nc         | cc          | cc by nc(?: [1234] [05])?
cc-by            | cc          | cc by(?: [1234] [05])?
odbl             | database    | open database
odc-by           | open        | open data commons attribution
pddl             | domain      | public domain dedication and
ofl-1.1          | font        | (?:sil )?open font
python-2.0       | python      | python software foundation
php-3.01         | php         | php
ruby             | ruby        | ruby
openssl          | openssl     | openssl
postgresql       | postgresql  | postgresql
w3c              | w3c         | w3c(?: software)?(?: notice and)?
ncsa             | ncsa        | (?:university of illinois )?ncsa(?: open source)?
vim              | vim         | vim
curl             | curl        | curl
json             | json        | json
ms-pl            | microsoft   | microsoft public
ms-rl            | microsoft   | microsoft reciprocal
ecl-2.0          | educational | educational community
upl-1.0          | universal   | universal permissive
sspl-1.0         | server      | server side public
busl-1.1         | business    | business source
elastic-2.0      | elastic     | elastic
polyform         | polyform    | polyform [a-z]+
llama            | llama       | llama ?[234]?(?: [0-9])? community
epl-1.0          | epl         | epl{v}?1(?: 0)?
epl-2.0          | epl         | epl{v}?2(?: 0)?
bsl-1.0          | bsl         | bsl{v}?1 0
ofl-1.1          | ofl         | (?:sil )?ofl(?:{v}?1 1)?
eupl             | eupl        | eupl(?:{v}?1 [0-2])?
cddl             | cddl        | cddl(?:{v}?1 [01])?
osl-3.0          | osl         | osl{v}?3 0
afl-3.0          | afl         | afl{v}?3 0
odbl             | odbl        | odbl(?:{v}?1 0)?
upl-1.0          | upl         | upl(?:{v}?1 0)?
ms-pl            | ms          | ms pl
ms-rl            | ms          | ms rl
python-2.0       | psf         | psf(?:{v}?2(?: 0)?)?
wtfpl            | wtfpl       | wtfpl
sspl-1.0         | sspl        | sspl(?:{v}?1(?: 0)?)?
busl-1.1         | busl        | busl(?:{v}?1 1)?
openrail         | rail        | (?:bigscience |creativeml )?open ?rail(?: m)?
"""

#: priority | confidence | pattern around the name
FORMS = """
5 | 1.0  | spdx license identifier {name}
4 | 0.95 | (?:licen[sc]ed|released|distributed|available|provided|published|covered) under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?
3 | 0.8  | {name} licen[sc]e
"""

#: priority | confidence | label | keyword | pattern
PASSAGES = """
2 | 0.9 | mit          | granted    | permission is hereby granted free of charge to any person obtaining a copy
2 | 0.9 | isc          | permission | permission to use copy modify and or distribute this software for any purpose with or without fee
2 | 0.9 | bsd          | binary     | redistribution and use in source and binary forms with or without modification are permitted
2 | 0.7 | bsd-3-clause | endorse    | may be used to endorse or promote products derived from this software
2 | 0.9 | bsd-4-clause | materials  | all advertising materials mentioning features or use of this software
2 | 0.9 | gpl          | free       | this program is free software you can redistribute it and or modify it
2 | 0.9 | lgpl         | library    | this library is free software you can redistribute it and or modify it
2 | 0.7 | gpl          | general    | (?:gnu )?general public licen[sc]e
2 | 0.9 | apache-2.0   | compliance | you may not use this file except in compliance with the license
2 | 0.9 | zlib         | altered    | altered source versions must be plainly marked as such
2 | 0.9 | bsl-1.0      | obtaining  | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
2 | 0.9 | unlicense    | unencumbered | this is free and unencumbered software released into the public domain
2 | 0.9 | mpl-2.0      | mozilla    | this source code form is subject to the terms of the mozilla public license
3 | 0.9 | apache-2.0   | apache     | apache license version 2 0
3 | 0.9 | gpl-2.0      | general    | gnu general public license version 2
3 | 0.9 | gpl-3.0      | general    | gnu general public license version 3
3 | 0.9 | lgpl-2.1     | lesser     | gnu lesser general public license version 2 1
3 | 0.9 | lgpl-3.0     | lesser     | gnu lesser general public license version 3
3 | 0.9 | agpl-3.0     | affero     | gnu affero general public license version 3
3 | 0.9 | gfdl         | documentation | gnu free documentation license
3 | 0.9 | mpl-1.1      | mozilla    | mozilla public license version 1 1
3 | 0.9 | mpl-2.0      | mozilla    | mozilla public license version 2 0
3 | 0.9 | epl-2.0      | eclipse    | eclipse public license v(?:ersion)? 2 0
3 | 0.9 | bsl-1.0      | boost      | boost software license version 1 0
3 | 0.9 | cddl         | common     | common development and distribution license
3 | 0.9 | eupl         | european   | european union public licen[sc]e
3 | 0.9 | osl-3.0      | open       | open software license v(?:ersion)? ?3 0
3 | 0.9 | ofl-1.1      | font       | sil open font license version 1 1
3 | 0.9 | busl-1.1     | business   | business source license 1 1
3 | 0.9 | sspl-1.0     | server     | server side public license version 1
1 | 0.6 | public-domain | domain    | (?:released|dedicated|placed|is) (?:in|in ?to|to) the public domain
1 | 0.5 | proprietary  | reserved   | all rights reserved
1 | 0.5 | proprietary  | confidential | (?:proprietary and confidential|confidential and proprietary)
"""


def _fields(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def license_hints() -> str:
    """A pattern for what every rule's match holds: the fixed part of its form, or the whole passage."""
    parts = [max(form.split("{name}"), key=len).strip() for _, _, form in _fields(FORMS)]
    return "(?<![^ ])(?:" + "|".join([*parts, *(passage[-1] for passage in _fields(PASSAGES))]) + ")"


def license_rules() -> list[tuple[int, float, str, str, str]]:
    """Every rule as priority, confidence, label, keyword and pattern, the highest priority first."""
    rules = [
        (int(priority), float(confidence), label, keyword, form.replace("{name}", f"(?:{name})").replace("{v}", VERSION))
        for priority, confidence, form in _fields(FORMS)
        for label, keyword, name in _fields(NAMES)
    ]
    rules += [(int(priority), float(confidence), label, keyword, pattern) for priority, confidence, label, keyword, pattern in _fields(PASSAGES)]
    return sorted(rules, key=lambda rule: -rule[0])
