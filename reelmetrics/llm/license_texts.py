"""What licences say: short phrases that name one, and the notices that grant one.

In a notice, brackets enclose the mandatory phrases. The other words may differ a little.
"""

#: Phrases whose every place is counted, with the label they give.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Phrases that name a licence; any one is enough.
NAMES = {
    "agpl": ("gnu affero general public license",),
    "apache-2.0": ("apache license version 2 0", "apache license 2 0"),
    "artistic-2.0": ("artistic license 2 0",),
    "bsl-1.0": ("boost software license version 1 0",),
    "cc-by-nc": ("cc by nc",),
    "cc-by-nd": ("cc by nd",),
    "cc-by-sa": ("cc by sa",),
    "cc0": ("cc0 1 0",),
    "epl": ("eclipse public license",),
    "gpl-2": ("gnu general public license version 2", "gnu general public license v2"),
    "gpl-3": ("gnu general public license version 3", "gnu general public license v3"),
    "lgpl": ("gnu lesser general public license",),
    "mit": ("mit license",),
    "mpl": ("mozilla public license",),
}

_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    [GNU General Public License] as published by the Free Software Foundation, either [version {}] of the
    License, or (at your option) any later version.
"""

#: Notices by label.
NOTICES = {
    "apache-2.0": """
        Licensed under the [Apache License], [Version 2.0] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
    """,
    "bsd": """
        [Redistribution and use in source and binary forms], with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must [retain the above copyright notice],
        this list of conditions and the following disclaimer.
    """,
    "gpl-2": _GNU.format(2),
    "gpl-3": _GNU.format(3),
    "isc": """
        [Permission to use, copy, modify, and/or distribute this software for any purpose] with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice [appear in all copies].
    """,
    "mit": """
        [Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software [without restriction], including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software
    """,
    "unlicense": """
        [This is free and unencumbered software] released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        [for any purpose, commercial or non-commercial]
    """,
    "zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions: The origin of this software
        [must not be misrepresented]; you must not claim that you wrote the original software. If you use this software in
        a product, an acknowledgment in the product documentation would be appreciated but is not required.
        [Altered source versions must be plainly marked as such]
    """,
}
