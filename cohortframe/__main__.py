"""``python -m cohortframe JOB [options]``"""

import sys

from cohortframe.cli import main

sys.exit(main())
