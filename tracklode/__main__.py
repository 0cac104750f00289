from tracklode.cli import main

main()
