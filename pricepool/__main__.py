import sys

from pricepool.cli import main

sys.exit(main())
