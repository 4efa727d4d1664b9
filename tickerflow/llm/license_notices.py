"""Default templates for licence scanning. Matching ignores case and punctuation."""

# Licence names, matched wherever their words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {0} as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {0} for more details."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_CREATIVE_COMMONS = (
    "This work is licensed under a Creative Commons {} 4.0 International License."
)

# Standard notices and grants for common licences, labelled with lowercase SPDX identifiers.
NOTICES = [
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    ("mit", "Released under the MIT License."),
    (
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "gpl-2.0",
        _GNU.format("GNU General Public License").replace("version 3", "version 2"),
    ),
    ("gpl-2.0", "Licensed under the GNU General Public License, version 2."),
    ("gpl-3.0", _GNU.format("GNU General Public License")),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3."),
    ("lgpl", _GNU.format("GNU Lesser General Public License")),
    ("agpl", _GNU.format("GNU Affero General Public License")),
    ("bsd-2-clause", _BSD),
    (
        "bsd-3-clause",
        f"""{_BSD} Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ),
    ("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("cc-by-4.0", _CREATIVE_COMMONS.format("Attribution")),
    ("cc-by-4.0", "CC BY 4.0"),
    ("cc-by-sa-4.0", _CREATIVE_COMMONS.format("Attribution-ShareAlike")),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("cc-by-nc-4.0", _CREATIVE_COMMONS.format("Attribution-NonCommercial")),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    (
        "cc-by-nc-sa-4.0",
        _CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike"),
    ),
    ("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
    ("cc-by-nd-4.0", _CREATIVE_COMMONS.format("Attribution-NoDerivatives")),
    ("cc-by-nd-4.0", "CC BY-ND 4.0"),
    (
        "cc-by-nc-nd-4.0",
        _CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives"),
    ),
    ("cc-by-nc-nd-4.0", "CC BY-NC-ND 4.0"),
]
