from daytide.cli import main

main()
