"""License text templates in SPDX License List markup.

`<<beginOptional>> ... <<endOptional>>` marks optional text. `<<var;name="...";match="...">>` marks a variable:
`match="a|b c"` matches one of the listed phrases, `match=".{0,12}"` up to 12 words, `match=".*"` any number of
words, and `match=".+"` at least one word.
"""

_LICENSE = '<<var;name="license";match="license|licence">>'
_VERSION = '<<var;name="version";match="version|v|">>'
_HOLDER = '<<var;name="holder";match=".*">>'

# License family names. A match means that a license is mentioned, not necessarily granted.
MENTIONS = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)


def _wildcard_var(name: str, words: int) -> str:
    return f'<<var;name="{name}";match=".{{0,{words}}}">>'


def _build_gnu_notices(variant: str, version: str) -> tuple[str, str]:
    """Build the short and standard notice templates for a GNU license."""
    return (
        f'GNU {variant} General Public {_LICENSE} <<var;name="version";match="version {version}|v{version}">>',
        f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {variant} General
        Public {_LICENSE} as published by the Free Software Foundation, <<beginOptional>> either <<endOptional>>
        version {version} <<beginOptional>> of the {_LICENSE} <<endOptional>>
        <<beginOptional>> or (at your option) any later version. <<endOptional>>""",
    )


def _build_bsd_template(third_clause: str) -> str:
    return f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: {_wildcard_var("bullet", 1)} Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer. {_wildcard_var("bullet", 1)}
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.
        {third_clause} THIS SOFTWARE IS PROVIDED {_HOLDER} "AS IS" AND ANY
        <<var;name="express";match="EXPRESS|EXPRESSED">> OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""


_ENDORSEMENT = f"""{_wildcard_var("bullet", 1)} Neither the name of {_HOLDER} nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written permission."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice <<beginOptional>> (including the next paragraph) <<endOptional>>
    shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
    WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
    FOR A PARTICULAR PURPOSE AND <<var;name="infringement";match="NONINFRINGEMENT|NON-INFRINGEMENT">>. IN NO EVENT
    SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
    TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
    SOFTWARE."""

_ISC = """Permission to use, copy, modify, and <<beginOptional>> /or <<endOptional>> distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""

_APACHE = f"""<<var;name="grant";match="licensed|released|distributed">> under <<beginOptional>> the terms of
    <<endOptional>> the Apache {_LICENSE}, {_VERSION} 2.0 <<beginOptional>> (the "License"); you may not use
    {_wildcard_var("work", 3)} except in compliance with the License. <<endOptional>>"""

_MPL = f"This Source Code Form is subject to the terms of the Mozilla Public {_LICENSE}, {_VERSION} 2.0."

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# License grants and standard notices, labeled with lowercase SPDX identifiers.
NOTICES = (
    ("mit", _MIT),
    (
        "mit",
        f'<<var;name="grant";match="licensed|released|distributed">> under the MIT {_LICENSE}',
    ),
    ("isc", _ISC),
    ("bsd-2-clause", _build_bsd_template("")),
    ("bsd-3-clause", _build_bsd_template(_ENDORSEMENT)),
    ("apache-2.0", _APACHE),
    ("mpl-2.0", _MPL),
    *(("gpl-2.0", notice) for notice in _build_gnu_notices("", "2")),
    *(("gpl-3.0", notice) for notice in _build_gnu_notices("", "3")),
    *(("lgpl-2.1", notice) for notice in _build_gnu_notices("Lesser", "2.1")),
    *(("lgpl-3.0", notice) for notice in _build_gnu_notices("Lesser", "3")),
    *(("agpl-3.0", notice) for notice in _build_gnu_notices("Affero", "3")),
    *(
        (
            f"cc-{abbreviation}-4.0",
            f'<<var;name="title";match="CC {abbreviation}|Creative Commons {name}">> 4.0',
        )
        for abbreviation, name in _CREATIVE_COMMONS.items()
    ),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>> Universal <<endOptional>>"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
)
