{contents}
