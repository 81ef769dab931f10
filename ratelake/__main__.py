from ratelake.cli import main

main()
