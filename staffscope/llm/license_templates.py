"""License notice templates, keyed by label. See `license_scan` for the markup syntax."""

_VERSION = "<<beginOptional>>version<<endOptional>>"
_LICENSED = (
    "<<beginOptional>>licensed under<<endOptional>> <<beginOptional>>the<<endOptional>>"
)
_BY_THE_FOUNDATION = (
    "<<beginOptional>>as published by the Free Software Foundation <<beginOptional>>either<<endOptional>>"
    "<<endOptional>>"
)
_BULLET = '<<var;name="bullet";words="0-1">>'
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""

# The wording comes from the license texts and the standard notices recommended by their publishers.
NOTICES = {
    "agpl-3": [
        f"{_LICENSED} GNU Affero General Public License {_BY_THE_FOUNDATION} {_VERSION} 3"
    ],
    "all-rights-reserved": [
        '<<beginOptional>>Copyright <<var;name="holder";words="1-12">><<endOptional>> All rights reserved'
    ],
    "apache-2": [
        f"{_LICENSED} Apache License, {_VERSION} 2.0 <<beginOptional>>(the License); you may not use this "
        '<<var;name="work";words="1-3">> except in compliance with the License<<endOptional>>',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd-2-clause": [
        f"{_BSD_CONDITIONS} This software is provided",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "bsd-3-clause": [
        f'{_BSD_CONDITIONS} {_BULLET} Neither the name of <<var;name="holder";words="1-12">> nor the names of its '
        "contributors may be used to endorse or promote products derived from this software",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        'Creative Commons Attribution <<var;name="version";words="1-1">>.0',
        "CC BY 4.0",
    ],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-Non-Commercial",
    ],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike", f"{_LICENSED} CC BY-SA"],
    "cc0": ["CC0 1.0 <<beginOptional>>Universal<<endOptional>>"],
    "gpl-2": [
        f"{_LICENSED} GNU General Public License {_BY_THE_FOUNDATION} {_VERSION} 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3": [
        f"{_LICENSED} GNU General Public License {_BY_THE_FOUNDATION} {_VERSION} 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "isc": [
        "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any "
        "purpose with or without fee is hereby granted"
    ],
    "lgpl-3": [
        f"{_LICENSED} GNU Lesser General Public License {_BY_THE_FOUNDATION} {_VERSION} 3"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        '<<var;name="work";words="1-12">> to deal in the <<var;name="work";words="1-2">> without restriction',
        "SPDX-License-Identifier: MIT",
    ],
    "mpl-2": [
        f"{_LICENSED} Mozilla Public License, <<beginOptional>>v.<<endOptional>> {_VERSION} 2.0"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
